"""Reports on the star schema: demand, revenue, duration and routes."""

"""Generic DataFrame operations that are independent of the trip data model."""

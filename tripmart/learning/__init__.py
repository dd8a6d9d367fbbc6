"""ML models trained on the fact table: durations, tips, demand, zone clusters and anomalies."""

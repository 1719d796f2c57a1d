"""Spark ML models trained on the logs. Each job saves its model and scores with the reloaded copy."""

"""Scoring models. Feature engineering and training run in Spark, and scores are deterministic for a given input."""

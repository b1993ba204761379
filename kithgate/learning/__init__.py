"""Spark ML models that help staff prioritize their work."""

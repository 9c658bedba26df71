"""Spark ML models trained on parsed reports."""

"""Loyalty analytics for retail chains on Spark, from file ingestion to customer segments and personalized offers."""

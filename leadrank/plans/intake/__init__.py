"""Source data ingestion and validation."""

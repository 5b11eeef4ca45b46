"""Multi-step jobs that modify a warehouse: setup, ingestion, monitoring and maintenance."""

"""DataFrame -> DataFrame operators of the ingestion and analysis jobs."""

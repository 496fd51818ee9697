"""DataFrame -> DataFrame operators: analytics, dashboard datasets, ingestion,
constraint checks and loads."""

"""Query plans: analytics, star schema, dashboard, data quality, feed ingest
and models."""

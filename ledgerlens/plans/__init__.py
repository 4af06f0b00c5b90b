"""Jobs over a folder of tables: ingestion, maintenance, catalog and reports."""

"""Source tables, ingestion, and report files and history stores."""

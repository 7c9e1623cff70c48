"""Reading, staging, loading and exporting release tables and collections."""

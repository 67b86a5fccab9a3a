"""Input sources: Parquet tables, sensor uploads, text visit folders and feeds."""

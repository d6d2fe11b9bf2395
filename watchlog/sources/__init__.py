"""Sources: delivered-file selection, Parquet tables, raw lines and day folders of TSV files."""

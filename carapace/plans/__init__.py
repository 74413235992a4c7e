"""Whole jobs.  Each public function takes ``(spark, tables_dir)``, reads the
tables it needs from ``<tables_dir>/<name>.parquet`` and returns a DataFrame."""

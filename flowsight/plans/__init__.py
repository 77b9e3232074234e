"""End-to-end jobs.  Each public function takes ``(spark, folder)`` where
``folder`` holds the input tables as ``<name>.parquet``, and returns a DataFrame."""

"""End-to-end jobs. Every public function takes ``(spark, root, ...)`` where ``root`` is a
folder holding the input tables as ``<name>.parquet``, and returns a DataFrame."""

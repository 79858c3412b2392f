"""The analyses. Each public function named after a job takes ``(spark, tables_dir)``
and returns its result as a DataFrame; the DataFrame-level building blocks beside
them take and return DataFrames so that batch and streaming forms share them."""

"""The queries: each public function of ``(spark, tables_dir, ...)`` returns a lazy DataFrame."""

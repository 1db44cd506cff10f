"""Named queries and whole jobs.

Every public function here takes ``(spark, tables_dir, ...)`` where
``tables_dir`` is a folder holding the Parquet tables (``accidents``,
``connection_lines``, ``run_reports``), and returns a DataFrame.  Extra
parameters have the documented defaults.
"""

"""Jobs over the landed tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``encounters.parquet``, ``extract_lines.parquet`` and
``mapping_lines.parquet``.  Where the result can be stated in plain SQL, the
job's module carries that SQL (DuckDB dialect, over views named after the
tables) as an independent statement of what the job computes.
"""

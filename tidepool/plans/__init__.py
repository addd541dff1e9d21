"""Jobs over a folder of warehouse tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

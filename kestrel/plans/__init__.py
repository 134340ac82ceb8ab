"""End-to-end jobs of ``(spark, tables_dir)`` over a folder holding one ``<name>.parquet`` per table."""

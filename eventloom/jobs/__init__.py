"""Runnable jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
explicit schemas, writes the tables its contract names below a fresh run
folder in the session's shared checkpoint folder, and returns its result as a
DataFrame (read back from what it wrote where it writes).
"""

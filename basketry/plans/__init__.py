"""End-to-end jobs. Query functions take ``(spark, tables_dir)``, read the named
tables they need from that folder and return the result as a DataFrame."""

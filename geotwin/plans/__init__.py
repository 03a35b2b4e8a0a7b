"""End-to-end jobs over the lead, account and upload tables.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

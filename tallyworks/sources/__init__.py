"""Readers and writers: Parquet, CSV, Excel workbooks, databases and landed JSON pages."""

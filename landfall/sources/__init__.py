"""Readers and writers: SAS files, delimited text, partitioned Parquet and scratch space."""

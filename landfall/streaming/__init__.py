"""Streaming jobs that incrementally update tables from files, records and revisions.

Records can arrive months late and must still be processed, so no job uses a watermark. State bounded by the number of
codes and dates lives in Spark's state store. State that grows with the record count lives in Parquet tables instead,
where it uses storage but no executor memory. Every batch can be replayed without data loss or duplicates.
"""

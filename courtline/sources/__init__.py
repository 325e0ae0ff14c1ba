"""Readers and writers: raw feed tables, season-partitioned Parquet, CSV and the JSON archive."""

from courtline.sources.archive import archive_payloads, publish_dataset, read_archive
from courtline.sources.csv import read_bio_csv, read_box_csv, write_bio_csv, write_box_csv
from courtline.sources.raw import RAW_TABLES, read_table
from courtline.sources.seasons import read_legacy_seasons, read_seasons, write_seasons

__all__ = [
    "RAW_TABLES", "archive_payloads", "publish_dataset", "read_archive", "read_bio_csv",
    "read_box_csv", "read_legacy_seasons", "read_seasons", "read_table",
    "write_bio_csv", "write_box_csv", "write_seasons",
]

"""Readers and writers of the point tables (CSV deliveries and Parquet)."""

from courtline.sources.files import (
    read_delivery_csv,
    read_delivery_text_csv,
    read_partitions,
    read_table,
    write_csv_single,
    write_partitioned,
    write_table,
)

__all__ = [
    "read_delivery_csv",
    "read_delivery_text_csv",
    "read_partitions",
    "read_table",
    "write_csv_single",
    "write_partitioned",
    "write_table",
]

"""Readers for delimited archives, headerless CSV and XML record files."""

from letterpress.sources.csv import bind_typed_columns, scan_csv
from letterpress.sources.delimited import (
    drop_short_records,
    mask_positions,
    project_field_mask,
    read_records,
    scan_delimited,
    scan_delimited_typed,
    scan_file_pattern,
    scan_gzip,
    split_fields,
)
from letterpress.sources.xml import scan_xml

__all__ = [
    "bind_typed_columns",
    "drop_short_records",
    "mask_positions",
    "project_field_mask",
    "read_records",
    "scan_csv",
    "scan_delimited",
    "scan_delimited_typed",
    "scan_file_pattern",
    "scan_gzip",
    "scan_xml",
    "split_fields",
]

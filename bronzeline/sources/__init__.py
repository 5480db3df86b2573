"""Readers: delimited landing files and the landing tables of raw lines and fields."""

from bronzeline.sources.csv import (
    csv_scan_directory,
    csv_scan_inferred,
    csv_scan_permissive,
    csv_scan_typed,
    landing_scan,
)
from bronzeline.sources.landing import (
    read_landing,
    read_raw,
    services_lines,
    split_services,
    well_formed,
    with_folder,
)

__all__ = [
    "csv_scan_directory",
    "csv_scan_inferred",
    "csv_scan_permissive",
    "csv_scan_typed",
    "landing_scan",
    "read_landing",
    "read_raw",
    "services_lines",
    "split_services",
    "well_formed",
    "with_folder",
]

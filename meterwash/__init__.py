"""Cleaning and validation of cloud usage and billing records on Apache Spark."""

from meterwash.operators.lookups import SiteTables
from meterwash.operators.quality import quality_report
from meterwash.operators.standardize import RULES, Rule
from meterwash.session import get_session
from meterwash.sources.clean_csv import read_clean_csv, write_clean_csv
from meterwash.sources.drop_folder import read_csv_export, read_drop_folder
from meterwash.sources.exports import as_text, read_parquet_export

__all__ = [
    "RULES",
    "Rule",
    "SiteTables",
    "as_text",
    "get_session",
    "quality_report",
    "read_clean_csv",
    "read_csv_export",
    "read_drop_folder",
    "read_parquet_export",
    "write_clean_csv",
]

"""Access to the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterwash.operators.cleaner import Cleaner
from meterwash.operators.lookups import SiteTables
from meterwash.schema import LOADER_TYPES
from meterwash.sources.exports import read_parquet_export

CATALOG_SCHEMA = "entry_no bigint, canonical string, variants array<string>"
ALIAS_SCHEMA = "alias string, canonical string"
UNIT_SCHEMA = "unit string, seconds int"
FILE_SCHEMA = "file_id bigint, file_name string, body string"


class Tables:
    """Reader for a data directory with one Parquet file or directory per table, named ``<table>.parquet``.

    ``raw_billing`` is the export, ``late_billing`` holds the late-arriving deliveries, and
    ``billing_files`` is an archive of CSV exports with one row per file. ``sku_catalog`` lists the
    SKUs; ``region_aliases``, ``department_aliases``, ``project_aliases`` and ``unit_factors``
    are the site-specific lookup tables. Tables are loaded lazily.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str, schema: str | None = None) -> DataFrame:
        """Read a table without transforming it, optionally with an explicit schema."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table_name))

    @cached_property
    def export(self) -> DataFrame:
        """The raw billing export, with source columns loaded as strings."""
        return read_parquet_export(self.spark, self.path("raw_billing"))

    @cached_property
    def export_as_sent(self) -> DataFrame:
        """The export in its source schema, which may have extra or missing columns, without the loader metadata."""
        return self.read("raw_billing").drop(*LOADER_TYPES)

    @cached_property
    def late_deliveries(self) -> DataFrame:
        """The late deliveries, with source columns loaded as strings."""
        return read_parquet_export(self.spark, self.path("late_billing"))

    @cached_property
    def files(self) -> DataFrame:
        """The archived CSV exports."""
        return self.read("billing_files", FILE_SCHEMA)

    @cached_property
    def site(self) -> SiteTables:
        """The site-specific lookup tables."""
        alias_dfs = (
            self.read(f"{name}_aliases", ALIAS_SCHEMA)
            for name in ("region", "department", "project")
        )
        return SiteTables(*alias_dfs, self.read("unit_factors", UNIT_SCHEMA))

    @cached_property
    def cleaner(self) -> Cleaner:
        """A cleaner that uses the built-in rules and the data directory's SKU catalog."""
        return Cleaner(self.read("sku_catalog", CATALOG_SCHEMA))

    def records(self, *columns: str) -> DataFrame:
        """Return ``row_order`` and the given raw or clean columns for all export records, including duplicates."""
        cleaner = self.cleaner if "sku_clean" in columns else Cleaner()
        return cleaner.standardize(self.export, columns)

    def kept(self, *columns: str) -> DataFrame:
        """Return ``row_order`` and the given raw or clean columns for the deduplicated export records."""
        return self.cleaner.kept(self.export, columns)

"""Load billing exports with every cell as a string, so that dirty values reach the cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from meterwash.functions.vocabulary import NULL_MARKERS
from meterwash.schema import LOADER_TYPES, OPTIONAL_COLUMNS, ROW_ORDER, TEXT_COLUMNS
from meterwash.session import cached_per_context


class MissingColumnsError(ValueError):
    """Raised when an export is missing columns required by the cleaning rules."""


@cached_per_context
def _null_markers() -> list[Column]:
    return [lit(marker) for marker in NULL_MARKERS]


@cached_per_context
def loaded_cell(name: str) -> Column:
    """Cast a column to string, lowercase its name and replace null markers with null. Other values are unchanged."""
    cell = col(name).cast("string")
    return when(~cell.isin(_null_markers()), cell).alias(name.lower())


def require_columns(column_names: Sequence[str]) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing (case-insensitive)."""
    available_cols = {*map(str.lower, column_names), *OPTIONAL_COLUMNS}
    if missing_cols := [name for name in TEXT_COLUMNS if name not in available_cols]:
        raise MissingColumnsError(
            f"The export lacks columns that the cleaning rules read: {', '.join(missing_cols)}. It has: {', '.join(column_names)}."
        )


def as_text(export_df: DataFrame) -> DataFrame:
    """Select the loader columns and the 28 text columns from a batch or streaming export.

    Column names are case-insensitive. Extra columns are dropped, and missing optional columns are null.
    """
    require_columns(export_df.columns)
    source_names = {name.lower(): name for name in export_df.columns}
    null_string = lit(None).cast("string")
    return export_df.select(
        *(
            col(source_names[name]).alias(name)
            for name in LOADER_TYPES
            if name in source_names
        ),
        *(
            (
                loaded_cell(source_names[name])
                if name in source_names
                else null_string.alias(name)
            )
            for name in TEXT_COLUMNS
        ),
    )


def read_parquet_export(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet export. Without a ``row_order`` column, records are ordered by file path and row index."""
    export_df = spark.read.parquet(path)
    if ROW_ORDER not in map(str.lower, export_df.columns):
        export_df = export_df.withColumn(
            ROW_ORDER, struct("_metadata.file_path", "_metadata.row_index")
        )
    return as_text(export_df)

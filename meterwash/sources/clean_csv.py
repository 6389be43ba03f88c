"""Read and write the clean table as a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from meterwash.functions.timestamps import format_utc
from meterwash.schema import CLEAN_COLUMNS, CLEAN_TYPES, to_ddl
from meterwash.sources.outputs import create_overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_clean_csv(clean_df: DataFrame, folder: str) -> None:
    """Write the 30 clean columns, overwriting previous output. Every file has a header, and nulls are empty cells."""
    output_df = clean_df.select(*CLEAN_COLUMNS).withColumn(
        "ts_utc_corrected", format_utc("ts_utc_corrected")
    )
    create_overwrite_writer(output_df, folder).format("csv").options(
        **_CSV_OPTIONS
    ).save()


def read_clean_csv(
    spark: SparkSession, folder: str, time_as_text: bool = False
) -> DataFrame:
    """Read the output of :func:`write_clean_csv` using the clean schema."""
    column_types = (
        {**CLEAN_TYPES, "ts_utc_corrected": "string"} if time_as_text else CLEAN_TYPES
    )
    reader = spark.read.schema(to_ddl(column_types)).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, timestampFormat="yyyy-MM-dd HH:mm:ssxxx")

"""Schema drift detection for delivered CSV files: find added, missing or reordered columns before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from meterwash.functions.text import first_matching_case
from meterwash.functions.vocabulary import NULL_MARKERS
from meterwash.operators.joins import join_skew_aware
from meterwash.schema import TEXT_COLUMNS
from meterwash.sources.csv_records import parse_variable_width_records, extract_headers
from meterwash.sources.drop_folder import read_segments
from meterwash.sources.scratch import materialize


def profile_layouts(
    spark: SparkSession, folder: str, arrivals_df: DataFrame | None = None
) -> DataFrame:
    """Profile the files under ``folder`` recursively, returning one row per layout and present or missing column.

    A layout is a distinct lowercased header, and ``layout_id`` is its smallest ``file_id``. A column's ``status``
    is ``expected``, ``moved``, ``extra`` or ``absent``. ``n_rows`` counts the records with no more fields than
    their header, and ``n_null`` counts their missing values. ``first_seen`` and ``last_seen`` come from
    ``arrivals_df``, which maps ``file_id`` to ``received_at``; they are null if it is omitted.
    """
    segments_df, files_df = read_segments(spark, folder)
    if arrivals_df is None:
        arrivals_df = files_df.select(
            "file_id", lit(None).cast("timestamp").alias("received_at")
        )
    files_df = files_df.filter("NOT hidden").join(
        extract_headers(segments_df, "file_path"), "file_path", "left"
    )
    files_df = files_df.withColumn("header", coalesce("header", array()))
    files_df = materialize(
        files_df.join(arrivals_df.select("file_id", "received_at"), "file_id", "left")
    )
    layouts_df = materialize(
        files_df.groupBy("header").agg(
            F.min("file_id").alias("layout_id"),
            count("*").alias("n_files"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    files_df = join_skew_aware(files_df, layouts_df, ["header"])
    files_df = materialize(
        files_df.select(
            "file_path", "header_segment", size("header").alias("width"), "layout_id"
        )
    )
    non_null_counts_df = _count_non_null_cells(segments_df, files_df)
    row_counts_df = non_null_counts_df.filter("position = 0").select(
        "layout_id", col("n_filled").alias("n_rows")
    )

    column_name = col("column_name")
    position = col("position")
    expected_columns = lit(list(TEXT_COLUMNS))
    exploded_columns = posexplode(
        concat("header", array_except(expected_columns, "header"))
    ).alias("place", "column_name")
    is_expected_position = column_name == get(expected_columns, "place")
    status_conditions = {
        "absent": position.isNull(),
        "expected": is_expected_position,
        "moved": column_name.isin(*TEXT_COLUMNS),
    }
    return (
        layouts_df.join(row_counts_df, "layout_id", "left")
        .select("*", exploded_columns)
        .withColumn("position", when(col("place") < size("header"), col("place") + 1))
        .join(non_null_counts_df, ["layout_id", "position"], "left")
        .fillna(0, ["n_rows", "n_filled"])
        .select(
            *(
                "layout_id",
                "position",
                "column_name",
                first_matching_case(status_conditions, "extra").alias("status"),
            ),
            *("n_files", "first_seen", "last_seen", "n_rows"),
            when(position.isNotNull(), col("n_rows") - col("n_filled")).alias("n_null"),
        )
    )


def _count_non_null_cells(segments_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Count non-null cells as ``n_filled`` per layout and position, aggregating before the join.

    Position 0 holds the record count.
    """
    non_null_flags = transform("cells", lambda cell: ~cell.isin(*NULL_MARKERS))
    cells_df = parse_variable_width_records(segments_df).select(
        "file_path",
        when(col("is_first"), col("segment")).alias("begins_segment"),
        size("cells").alias("n_cells"),
        posexplode(array_prepend(non_null_flags, True)).alias("position", "has_value"),
    )
    counts_df = (
        cells_df.filter("has_value")
        .groupBy("file_path", "begins_segment", "n_cells", "position")
        .count()
    )
    layout_counts_df = join_skew_aware(counts_df, files_df, ["file_path"])
    layout_counts_df = layout_counts_df.filter(
        "n_cells <= width AND NOT begins_segment <=> header_segment"
    )
    return materialize(
        layout_counts_df.groupBy("layout_id", "position").agg(
            F.sum("count").alias("n_filled")
        )
    )

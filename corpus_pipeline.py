"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the input columns. Handling of null IDs or texts, duplicate rows and extra
columns is defined by each stage's operator, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterwash.llm.decontamination import decontaminate
from meterwash.llm.line_quality import filter_by_quality
from meterwash.llm.near_duplicates import drop_near_duplicates
from meterwash.llm.packing import pack_pieces
from meterwash.llm.pii import pseudonymize_pii
from meterwash.llm.queries import SEQUENCE_TOKENS, read_table, build_sequence_pieces
from meterwash.sources.locations import glob
from meterwash.sources.scratch import create_scratch_folder, work_scope

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate and noisy lines, and drop documents that are too short, repetitive or corrupted."""
    return _refresh_char_count(filter_by_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    return _refresh_char_count(pseudonymize_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces, with their token IDs, into 2048-token sequences."""
    return pack_pieces(build_sequence_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch folder."""
    *_, packed_df = run_stages(
        spark, sf_dir, create_scratch_folder(spark, "pipeline")
    ).values()
    return packed_df


def run_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but write each stage's result under ``output`` and return all results keyed by stage name.

    An interrupted run resumes after the last completed stage, so ``output`` must not be shared between
    corpora. Each stage attempt writes to its own folder, and only successful attempts are read.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        attempt_dir = _find_successful_attempt(spark, f"{output}/{name}")
        if attempt_dir is None:
            attempt_dir = f"{output}/{name}/{uuid.uuid4().hex}"
            with work_scope(spark):
                stage(spark, docs, sf_dir).write.option(
                    _MARK_SUCCESS_CONF, True
                ).parquet(attempt_dir)
        docs = results[name] = spark.read.parquet(attempt_dir)
    return results


def _find_successful_attempt(spark: SparkSession, folder: str) -> str | None:
    markers = glob(spark, f"{folder}/*/_SUCCESS")
    return min(
        (marker.getPath().getParent().toString() for marker in markers), default=None
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )

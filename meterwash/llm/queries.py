"""Predefined queries over ``documents``, ``pages`` and ``benchmark``, stored as ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from meterwash.llm import warc
from meterwash.llm.decontamination import measure_contamination
from meterwash.llm.language import identify_languages, train_language_model
from meterwash.llm.line_quality import LINE_RULES, assess_quality
from meterwash.llm.near_duplicates import find_near_duplicate_groups
from meterwash.llm.packing import split_into_pieces, pack_pieces
from meterwash.llm.phrase_index import PhraseIndex
from meterwash.llm.pii import pseudonymize_pii
from meterwash.llm.shingles import SimilarityConfig
from meterwash.llm.token_store import TokenStore
from meterwash.llm.tokens import Vocabulary
from meterwash.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    parse_pattern_rule,
    parse_site_rule,
)
from meterwash.sources.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

SITE_VERDICTS = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Blocklist for gambling, adult content, pill sellers, spam, ads and executables. Applies when no site rule matches.
BLOCKED_PATTERNS = (
    "^casino^ ^poker^ ^bets^ ^betting^ ||adult^ ^porn^ ^xxx^ ^cheap^pills^ ^viagra^ ||spam^ ||ads^ /adserver/ .exe|"
).split()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from model training."""
    is_held_out = (
        (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out, "text", "lang"
    )
    model = train_language_model(docs.filter("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching site rule or fallback pattern."""
    rules = [parse_site_rule(verdict, site) for site, verdict in SITE_VERDICTS.items()]
    rules += [parse_pattern_rule(BLOCK, pattern) for pattern in BLOCKED_PATTERNS]
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read each page's record back through the index."""
    scratch_dir = create_scratch_folder(spark, "archives")
    stream_archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{scratch_dir}/streams"
    )
    corrupt_archive = (
        warc.normalize_archives(stream_archives, f"{scratch_dir}/seekable")
        .dropna(subset="error")
        .first()
    )
    if corrupt_archive:
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")
    pages = warc.read_pages(warc.read_index(spark, f"{scratch_dir}/seekable"))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position and checksum of each piece."""
    pieces = build_sequence_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def build_sequence_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces for packing, each with ``token_ids`` and ``ids_crc32``."""
    return _with_checksum(
        split_into_pieces(
            docs, Vocabulary.load(BYTE_VOCABULARY), SEQUENCE_TOKENS, end_id=0
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, its replacement count and the kinds of PII replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize_pii(docs, itemize=True).select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, counts of lines removed by cleaning, and whether it is kept."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_columns = (*(f"n_{rule}_lines" for rule in LINE_RULES), "lost_chars")
    quality_df = assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to bit-packed token files and read back each document's location, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(WORD_VOCABULARY),
        end_id=1,
    )
    return _with_checksum(store.read()).drop("token_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, a summary of matched items and a contamination flag."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids"))

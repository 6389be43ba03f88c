"""Finding and removing training documents that hold passages of a benchmark, in built-in operators only."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from meterwash.llm.frames import (
    ROW_KEY,
    pack_row,
    with_columns_evaluated_once,
    unpack_row,
    row_hash,
)
from meterwash.llm.phrase_index import (
    PhraseIndex,
    count_index_words,
    tokenize_for_index,
)
from meterwash.operators.joins import (
    can_broadcast,
    join_null_safe,
    join_skew_aware,
    join_salted,
)
from meterwash.sources.scratch import materialize, create_scratch_folder, work_scope


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least ``min_hit_percent`` of its words lie in windows of benchmark items.

    A window is ``window_words`` consecutive words of an item, or the whole of a shorter item. With
    ``slack``, it also counts where up to that many other words were put in between.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    slack: int = 0


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Per indexed document: ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has an ``item_id`` and a ``text``. ``spans`` are the runs of hit words, as ``start`` and
    exclusive ``end``; ``item_ids`` are the items with a window in the document, as sorted strings.

    A null text has no words. Each row gets the result for its own text, also if it is repeated or its
    id is null or shared. Items that share an id count as one; an item without an id hits words, but is
    not listed.
    """
    matches, windows = _find_window_matches(index, benchmark, rule)
    hits = materialize(
        join_null_safe(
            _aggregate_hits(matches, rule), _collect_item_ids(matches, windows), ROW_KEY
        )
    )
    sizes = index.documents.select(
        *ROW_KEY, count_index_words(col("text")).alias("n_words")
    )
    return join_skew_aware(sizes, hits, ROW_KEY).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """The rows, unchanged, that :func:`contamination` does not find contaminated. That includes null texts."""
    verdicts = create_scratch_folder(docs.sparkSession, "contaminated")
    with work_scope(docs.sparkSession):
        matches, _ = _find_window_matches(PhraseIndex.build(docs), benchmark, rule)
        contaminated = materialize(
            _aggregate_hits(matches, rule).filter("contaminated").select(*ROW_KEY),
            verdicts,
        )
    return unpack_row(
        join_skew_aware(
            pack_row(docs, "doc_id", row_hash()), contaminated, ROW_KEY, "anti"
        )
    )


def _find_window_matches(
    index: PhraseIndex, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """The occurrences of the benchmark's windows, and the table of each ``item_id`` with each ``phrase`` of it."""
    items = with_columns_evaluated_once(
        benchmark.select(col("item_id").cast("string"), "text"),
        words=tokenize_for_index(col("text")),
    )
    starts = sequence(lit(1), greatest(size("words") - rule.window_words + 1, lit(1)))
    phrase = F.slice("words", col("start"), rule.window_words).alias("phrase")
    windows = materialize(
        items.withColumn("start", explode(starts)).select("item_id", phrase).distinct()
    )
    return materialize(index.find(windows, rule.slack)), windows


def _collect_item_ids(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """The ``item_ids`` of the documents with a match. A window that very many documents hold is spread over tasks."""
    held = matches.select(*ROW_KEY, "phrase").distinct()
    if can_broadcast(windows):
        named = held.join(broadcast(windows), "phrase")
    else:
        named = join_salted(materialize(held), windows, ["phrase"], "inner")
    return named.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _aggregate_hits(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """``n_hit``, ``spans`` and ``contaminated`` of the documents with a match. It gathers each word at most once."""
    words = matches.select(
        *ROW_KEY,
        "n_words",
        explode(sequence("start", col("end") - 1)).alias("position"),
    )
    hit = words.groupBy(*ROW_KEY, "n_words").agg(
        sort_array(collect_set("position")).alias("hit")
    )
    after_hit = transform("hit", lambda position: position + 1)
    n_hit = size("hit").cast("bigint")
    starts = array_except("hit", after_hit)
    ends = array_except(after_hit, "hit")
    return hit.select(
        *ROW_KEY,
        n_hit.alias("n_hit"),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        (100 * n_hit >= rule.min_hit_percent * col("n_words").cast("bigint")).alias(
            "contaminated"
        ),
    )

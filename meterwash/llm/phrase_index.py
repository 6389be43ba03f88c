"""A positional inverted index for exact phrase and proximity search, using only built-in operators.

Each task writes its documents as one segment, with postings sorted by term. Building the index therefore
needs no shuffle, and even the most frequent term's posting list is partitioned as evenly as the corpus.

A search reads the posting lists of each phrase's rarest terms, shifts them by the terms' offsets in the
phrase, and intersects them, shortest list first. The few remaining candidates are verified against the
documents' words, so neither the skipped terms nor hash collisions can cause false positives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from meterwash.llm.frames import (
    ROW_KEY,
    ascii_lower,
    with_columns_evaluated_once,
    row_hash,
    split_words,
)
from meterwash.operators.joins import (
    can_broadcast,
    semi_join_null_safe,
    join_skew_aware,
    join_salted,
)
from meterwash.sources.scratch import materialize, create_scratch_folder

# ASCII characters other than letters and digits.
_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]+"
_POSTING_SCHEMA = "term int, row_hash bigint, position int"


def tokenize_for_index(text: Column) -> Column:
    """Split a text into words: runs of digits, lowercased ASCII letters and any non-ASCII characters."""
    return split_words(ascii_lower(text), _SEPARATORS)


def count_index_words(text: Column) -> Column:
    """Count the words that :func:`tokenize_for_index` produces for a text."""
    return size(split_words(text, _SEPARATORS)).cast("bigint")


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index over ``documents``, backed by stored ``postings``."""

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index every word of every text, writing to a new ``path`` or, by default, to application scratch space."""
        path = path or f"{create_scratch_folder(docs.sparkSession, 'index')}/postings"
        hashed_docs = with_columns_evaluated_once(
            docs.select("doc_id", "text"), row_hash=row_hash()
        )
        words = hashed_docs.select(
            "row_hash",
            posexplode(tokenize_for_index(col("text"))).alias("position", "word"),
        )
        postings = words.select(
            _hash_term(col("word")).alias("term"), "row_hash", "position"
        )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Open the index at ``path``, which must have been built from the same documents."""
        postings = docs.sparkSession.read.schema(_POSTING_SCHEMA).parquet(path)
        return cls(docs.select("doc_id", row_hash(), "text"), postings)

    def find(self, phrases: DataFrame, slack: int = 0, n_lists: int = 3) -> DataFrame:
        """Find every occurrence of each ``phrase``, an array of words from :func:`tokenize_for_index`.

        A match contains the phrase's words in order, with at most ``slack`` other words between them in
        total. Returns ``doc_id``, ``row_hash``, the document's ``n_words``, the ``phrase``, the position of its
        first word as ``start`` (0-based), and the earliest ``end`` (exclusive). ``n_lists``, the number of
        posting lists intersected per phrase, affects only performance.

        Null and empty texts and phrases match nothing. Duplicate rows and phrases are reported once.
        """
        if slack < 0 or n_lists < 1:
            raise ValueError(
                "A search needs a slack of 0 or more and at least one list"
            )
        plans = self._plans(phrases, n_lists)
        shift = explode(sequence(lit(0), lit(slack))).alias("shift")

        rarest_terms = plans.select(
            col("probes")[0]["term"].alias("term"), "phrase_no", "probes"
        )
        candidates = self._join_postings(rarest_terms, "inner").select("*", shift)
        start = col("position") - col("probes")[0]["offset"] - col("shift")
        candidates = candidates.select(
            "phrase_no", "probes", "row_hash", start.alias("start")
        ).filter("start >= 0")
        for rank in range(1, n_lists):
            probe = col("probes")[rank]
            probe_postings = self._postings_of(
                plans.select(probe["term"].alias("term"))
            )
            expected_postings = candidates.select(
                "*", probe["term"].alias("term"), shift
            )
            expected_postings = expected_postings.withColumn(
                "position", col("start") + probe["offset"] + col("shift")
            )
            candidates = expected_postings.join(
                probe_postings, ["term", "row_hash", "position"], "semi"
            ).select(candidates.columns)
        candidates = materialize(
            candidates.select("phrase_no", "row_hash", "start").distinct()
        )

        candidate_docs = semi_join_null_safe(
            self.documents,
            materialize(candidates.select("row_hash").distinct()),
            ["row_hash"],
        )
        tokenized_docs = with_columns_evaluated_once(
            candidate_docs.dropDuplicates(list(ROW_KEY)),
            words=tokenize_for_index(col("text")),
        ).drop("text")
        candidates = join_skew_aware(
            candidates, plans.select("phrase_no", "phrase"), ["phrase_no"], "inner"
        )
        candidate_spans = candidates.join(tokenized_docs, "row_hash").select(
            *ROW_KEY,
            size("words").alias("n_words"),
            "phrase",
            "start",
            explode(
                array(F.slice("words", col("start") + 1, size("phrase") + slack))
            ).alias("stretch"),
        )
        end = col("start") + _count_words_spanned(col("stretch"), col("phrase"))
        return (
            with_columns_evaluated_once(candidate_spans, end=end)
            .filter(isnotnull("end"))
            .drop("stretch")
        )

    def _plans(self, phrases: DataFrame, n_lists: int) -> DataFrame:
        """Return each distinct phrase with its ``probes``: the term and offset of its rarest words, rarest first."""
        distinct_phrases = (
            phrases.select("phrase").filter(size("phrase") > 0).distinct()
        )
        numbered_phrases = materialize(
            distinct_phrases.withColumn("phrase_no", monotonically_increasing_id())
        )
        terms = numbered_phrases.select(
            "phrase_no",
            posexplode(transform("phrase", _hash_term)).alias("offset", "term"),
        )
        posting_counts = materialize(
            self._postings_of(terms).groupBy("term").agg(count("*").alias("n_postings"))
        )
        # A term with no postings has a null count and sorts first, which eliminates its phrase at the first join.
        by_rarity = sort_array(
            collect_list(struct("n_postings", "term", "offset"))
        ).alias("by_rarity")
        ranked_terms = (
            join_skew_aware(terms, posting_counts, ["term"])
            .groupBy("phrase_no")
            .agg(by_rarity)
        )
        ranks = (least(lit(rank), size("by_rarity") - 1) for rank in range(n_lists))
        probes = array(
            *(get("by_rarity", rank).dropFields("n_postings") for rank in ranks)
        )
        return materialize(
            numbered_phrases.join(
                ranked_terms.select("phrase_no", probes.alias("probes")), "phrase_no"
            )
        )

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        return self._join_postings(materialize(terms.select("term").distinct()), "semi")

    def _join_postings(self, terms: DataFrame, how: str) -> DataFrame:
        """Join the postings to a materialized table on ``term``, salting hot terms if it is too large to broadcast."""
        if can_broadcast(terms):
            return self.postings.join(broadcast(terms), "term", how)
        return join_salted(self.postings, terms, ["term"], how)


def _hash_term(word: Column) -> Column:
    """Hash a word to a non-negative 31-bit term id, which Spark can radix sort in few passes."""
    return shiftrightunsigned(F.hash(word), 1)


def _count_words_spanned(span: Column, phrase: Column) -> Column:
    """Return the length of the shortest match of ``phrase`` starting at the first word of ``span``, or null if none."""

    def merge(state: Column, word: Column) -> Column:
        n_matched = state["found"]
        n_spanned = state["spanned"]
        next_state = _match_state(
            n_matched + (word == get(phrase, n_matched)).cast("int"), n_spanned + 1
        )
        return when(n_matched < size(phrase), next_state).otherwise(state)

    def finish(state: Column) -> Column:
        return when(state["found"] == size(phrase), state["spanned"])

    gapped_match_length = aggregate(span, _match_state(lit(0), lit(0)), merge, finish)
    return when(span == phrase, size(phrase)).when(
        get(span, 0) == get(phrase, 0), gapped_match_length
    )


def _match_state(n_matched: Column, n_spanned: Column) -> Column:
    return struct(n_matched.alias("found"), n_spanned.alias("spanned"))

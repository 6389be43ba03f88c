"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All logic uses built-in per-row expressions, with no shuffle. The most expensive step sorts a
document's word n-grams, so the running time is O(n log n) in the length of the text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from meterwash.llm.frames import (
    pack_row,
    with_columns_evaluated_once,
    unpack_row,
    using,
    split_words,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# In Java regexes, this matches the space and ASCII characters 9 to 13.
_WHITESPACE = r"\s+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3

# Sentence terminators: Western punctuation at the end of a word, or CJK, Arabic, Indic or Ethiopic punctuation.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]{0,3}(?!\S)|[。！？؟۔।॥።]|:\s*$"""
_SYMBOL_RUN = "[!?#*$%&~^=]{2,}"
_MENU_SEPARATOR = r"\s[|¦›•·](?=\s)"
# Navigation link labels that appear alone on a line.
_MENU_LABELS = (
    "home|menu|search|log ?in|log ?out|sign (?:in|up|out)|register|next(?: page)?|previous(?: page)?|read more"
    "|back to top|skip to (?:main )?content|contact us|about us|share this"
)
# Lowercase phrases from legal notices, consent banners, script warnings and placeholder text.
_BOILERPLATE_PHRASES = (
    "©",
    "copyright (c)",
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "licensed under",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents. A line is tagged with the first of these rules that it fails:

    - ``navigation``: it is a link label, or a menu whose entries average ``max_menu_entry_words`` words or fewer.
    - ``boilerplate``: it contains one of the ``notice_phrases`` and is at most ``max_notice_chars`` long.
    - ``punctuation``: it has no sentence terminator, or the number of symbol runs such as ``!!`` or ``$$$``
      exceeds ``max_mark_run_percent`` of its word count.
    """

    max_menu_entry_words: int = 3
    menu_labels: str = _MENU_LABELS
    max_notice_chars: int = 200
    notice_phrases: tuple[str, ...] = _BOILERPLATE_PHRASES
    max_mark_run_percent: int = 25

    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's cleaned text, quality metrics and pass/fail flags.

    Computed on the original text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier one; ``n_repeat_words``, the words covered by any word trigram that
    occurs more than once; and ``base_failed``, true if the text is too short or too repetitive.

    Produced by cleaning: ``clean_text``; ``n_<rule>_lines`` for each line rule; and ``lost_chars``, the
    non-whitespace characters in removed lines. ``kept`` is true unless ``base_failed`` or too much text was removed.

    Blank lines are preserved. A null or empty text has zero counts, is left unchanged, and is not kept. Each
    row is evaluated on its text alone, so ids and duplicate rows do not affect the result.
    """
    non_blank_lines = F.filter("lines.line", _has_word)
    counts = {
        "n_words": col("words.n_words"),
        "word_chars": col("words.word_chars"),
        "n_symbols": coalesce(regexp_count("text", lit(_SYMBOL)), lit(0)),
        "n_dup_lines": using(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": col("words.n_repeat_words"),
        **{
            f"n_{rule}_lines": size("lines") - size(array_remove("lines.fault", rule))
            for rule in LINE_RULES
        },
        "lost_chars": col("lost_chars"),
    }
    return unpack_row(
        _apply_quality_rules(docs, rules),
        **{name: count.cast("bigint") for name, count in counts.items()},
        base_failed=col("base_failed"),
        kept=col("kept"),
        clean_text=col("clean_text"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with their original columns and cleaned ``text``."""
    return unpack_row(
        _apply_quality_rules(docs, rules).filter("kept"), text=col("clean_text")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")
    lines = split(coalesce(text, lit("")), "\n")
    annotated_df = with_columns_evaluated_once(
        pack_row(docs, "text"),
        lines=transform(
            lines,
            lambda line: struct(
                line.alias("line"), _first_failed_rule(line, rules).alias("fault")
            ),
        ),
        words=using(split_words(text, _WHITESPACE), _compute_word_metrics),
    )
    passed_lines = F.filter("lines", lambda result: result["fault"].isNull())["line"]
    failed_lines = F.filter("lines", lambda result: result["fault"].isNotNull())["line"]
    lost_chars = length(
        regexp_replace(array_join(failed_lines, ""), _WHITESPACE, "")
    ).cast("bigint")
    n_words, word_chars, n_repeated = (
        col("words")[name] for name in ("n_words", "word_chars", "n_repeat_words")
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    return annotated_df.withColumns(
        {
            "lost_chars": lost_chars,
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * lost_chars <= rules.max_lost_percent * word_chars),
            "clean_text": when(text.isNotNull(), array_join(passed_lines, "\n")),
        }
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule a line fails, or null. Words are only counted if it has a separator or symbol run."""
    n_words = size(split_words(line, _WHITESPACE))

    def is_menu(n_separators: Column) -> Column:
        return (n_separators > 0) & (
            n_words - n_separators <= rules.max_menu_entry_words * (n_separators + 1)
        )

    def has_boilerplate_phrase(lowercase_line: Column) -> Column:
        return reduce(
            or_, map(lowercase_line.contains, rules.notice_phrases), lit(False)
        )

    def exceeds_symbol_run_limit(n_runs: Column) -> Column:
        return (n_runs > 0) & (
            100 * n_runs.cast("bigint")
            > rules.max_mark_run_percent * n_words.cast("bigint")
        )

    is_menu_label = line.rlike(rf"(?iU)\A\W*+(?:{rules.menu_labels})\W*+\z")
    return (
        when(~_has_word(line), lit(None).cast("string"))
        .when(
            using(regexp_count(line, lit(_MENU_SEPARATOR)), is_menu) | is_menu_label,
            "navigation",
        )
        .when(
            (length(line) <= rules.max_notice_chars)
            & using(lower(line), has_boilerplate_phrase),
            "boilerplate",
        )
        .when(
            ~line.rlike(_SENTENCE_END)
            | using(regexp_count(line, lit(_SYMBOL_RUN)), exceeds_symbol_run_limit),
            "punctuation",
        )
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _compute_word_metrics(words: Column) -> Column:
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_repeat_words": _count_repeated_ngram_words(words),
    }
    return struct(
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are first sorted as 64-bit integers, with a hash in the high 32 bits and the start index in the low 32.
    Only those with a duplicate hash are then compared by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start)
            for offset in range(_WINDOW_WORDS)
        ]

    def encode_ngram(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("bigint"), 32).bitwiseOR(start)

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND((1 << 31) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    candidates = _find_repeated_items(
        transform(start_words, encode_ngram), lambda encoded: shiftright(encoded, 32)
    )
    starts = _find_repeated_items(
        transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )["start"]
    covered_positions = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(covered_positions)))


def _find_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index + 1))) | (
                key(item) == key(get(sorted_items, index - 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return using(sort_array(items), select_duplicates)

"""Proposed corrections for values that pass the cleaning rules but are probably wrong or could be backfilled.

These reports do not modify the clean table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    regexp_extract,
    regexp_replace,
    struct,
    unix_seconds,
    when,
)

from meterwash.functions import amounts, numbers, timestamps
from meterwash.functions.text import first_matching_case, replace_chars
from meterwash.functions.vocabulary import UNALLOCATED, UNKNOWN, UNTAGGED
from meterwash.operators.joins import join_skew_aware
from meterwash.operators.reshape import unpivot
from meterwash.operators.standardize import RULES, Rule, standardize
from meterwash.schema import ROW_ORDER
from meterwash.sources.scratch import materialize

# Regex patterns for the notations that the cost rule misparses or rejects.
COST_NOTATIONS = {
    "exponent": r"(?<=[0-9.,])[eE][+−-]?[0-9]++",
    "brackets": r"\A[^0-9(]*+\(([^()]*+)\)[^0-9]*+\z",
    "typographic_minus": "−",
    "abbreviation_point": r"(?<=[A-Za-z])\.",
    "grouping_comma": r"\A[^0-9.,]*+[1-9][0-9]{0,2}(?:,[0-9]{2,3}(?=,))*+,[0-9]{3}[^0-9.,]*+\z",
    "grouping_points": r"\A[^0-9.,]*+[1-9][0-9]{0,2}(?:\.[0-9]{3}){2,}+[^0-9.,]*+\z",
}
# Regex replacements that make some of these notations parseable by the cost rule.
_NOTATION_REPLACEMENTS = {
    "exponent": "",
    "brackets": "-$1",
    "typographic_minus": "-",
    "abbreviation_point": "",
}

# Label columns that rarely change for a resource, mapped to their missing-value placeholders.
RESOURCE_LABELS = {
    "tag_owner_clean": (UNTAGGED,),
    "tag_env_clean": (UNTAGGED, UNKNOWN),
    "department_clean": (UNALLOCATED,),
    "project_clean": (UNALLOCATED,),
}


def implausible_times(
    raw_df: DataFrame, max_delay_days: int = 60, usual_delay_days: int = 2
) -> DataFrame:
    """Return the raw records whose event time is implausible given their arrival time.

    ``problem`` is ``swapped`` if swapping day and month puts the event at most ``usual_delay_days`` before
    arrival; ``ts_proposed`` then holds the corrected timestamp. Otherwise it is ``future`` for an event more
    than a day after arrival, or ``stale`` for one more than ``max_delay_days`` before arrival.
    """

    def swap_day_and_month(fields: Column) -> Column:
        return when(
            fields[1].rlike(r"\A\d"),
            array(*(fields[index] for index in (0, 2, 1, 3, 4, 5, 6))),
        )

    def compute_delay_days(ts_column: str) -> Column:
        return (
            unix_seconds("received_at") - unix_seconds(ts_column)
        ) / timestamps.SECONDS_PER_DAY

    rules = {
        **RULES,
        "swapped_fields": Rule(swap_day_and_month, "ts_fields"),
        "swapped_epoch": Rule(timestamps.epoch_seconds, "swapped_fields"),
        "ts_swapped": Rule(timestamps.instant, "swapped_epoch"),
    }
    delay_days = compute_delay_days("ts_utc")
    is_swapped = ~delay_days.between(-1, usual_delay_days) & compute_delay_days(
        "ts_swapped"
    ).between(-1, usual_delay_days)
    problem = first_matching_case(
        {
            "swapped": is_swapped,
            "future": delay_days < -1,
            "stale": delay_days > max_delay_days,
        },
        default=None,
    )
    return (
        standardize(raw_df, ["ts_utc", "ts_swapped"], rules)
        .withColumns(
            {"problem": problem, "ts_proposed": when(is_swapped, col("ts_swapped"))}
        )
        .filter(isnotnull("problem"))
        .select(ROW_ORDER, "ts", "ts_utc", "received_at", "problem", "ts_proposed")
    )


def misread_costs(raw_df: DataFrame) -> DataFrame:
    """Return the raw records whose cost notation is misparsed, with the corrected value in ``cost_proposed``.

    The cost rule parses ``1,200`` as 1.20 and ``Rs. 500`` as 0.50, and rejects ``2.1E+01``, ``(50.00)`` and
    ``1.234.567``. The correction normalizes the sign and thousands separators first, then applies any exponent.
    """
    notation = first_matching_case(
        {name: col("cost").rlike(pattern) for name, pattern in COST_NOTATIONS.items()},
        None,
    )

    def extract_normalized_digits(cost: Column) -> Column:
        for name, replacement in _NOTATION_REPLACEMENTS.items():
            cost = regexp_replace(cost, COST_NOTATIONS[name], replacement)
        return amounts.cost_digits(cost)

    def build_corrected_text(cost: Column, digits: Column) -> Column:
        mantissa = (
            when(
                digits.rlike(COST_NOTATIONS["grouping_comma"]),
                replace_chars(digits, ",", ""),
            )
            .when(
                digits.rlike(COST_NOTATIONS["grouping_points"]),
                replace_chars(digits, ".", ""),
            )
            .otherwise(amounts.cost_number(digits))
        )
        return concat(
            mantissa,
            replace_chars(
                regexp_extract(cost, COST_NOTATIONS["exponent"], 0), "−", "-"
            ),
        )

    rules = {
        **RULES,
        "likely_digits": Rule(extract_normalized_digits, "cost"),
        "likely_text": Rule(build_corrected_text, "cost", "likely_digits"),
        "likely_number": Rule(numbers.plain_number, "likely_text"),
        "cost_proposed": Rule(amounts.cost, "likely_number"),
    }
    candidates_df = raw_df.withColumn("notation", notation).filter(
        isnotnull("notation")
    )
    return (
        standardize(
            candidates_df, ["currency_clean", "cost_clean", "cost_proposed"], rules
        )
        .filter("cost_proposed IS NOT NULL AND NOT cost_proposed <=> cost_clean")
        .select(
            ROW_ORDER,
            "cost",
            "notation",
            "currency_clean",
            "cost_clean",
            "cost_proposed",
        )
    )


def backfill_labels(clean_df: DataFrame) -> DataFrame:
    """For each missing tag or allocation, propose the most frequent value among the resource's other records.

    ``n_supporting`` counts the records with the proposed value, and ``support_share`` is their share of the
    resource's records with a known value in that column. Ties go to the first label in code point order.
    """
    key_columns = ("resource_id_clean", "column_name")
    label_exprs = {
        name: {"label": when(~col(name).isin(*placeholders), col(name))}
        for name, placeholders in RESOURCE_LABELS.items()
    }
    valid_df = clean_df.filter("resource_id_clean IS NOT NULL AND resource_id_valid")
    valid_df = materialize(
        valid_df.select(ROW_ORDER, "resource_id_clean", *RESOURCE_LABELS)
    )
    labels_df = unpivot(
        valid_df, "column_name", label_exprs, keep=[ROW_ORDER, "resource_id_clean"]
    )

    label_count = col("count")
    is_missing = isnull("label")
    proposals_df = (
        labels_df.groupBy(*key_columns, "label")
        .count()
        .groupBy(*key_columns)
        .agg(
            F.min(
                when(
                    ~is_missing,
                    struct((-label_count).alias("order"), "label", label_count),
                )
            ).alias("best"),
            F.sum(when(~is_missing, label_count)).alias("n_known"),
            F.sum(when(is_missing, label_count)).alias("n_rows"),
        )
    )
    proposals_df = materialize(proposals_df.filter("n_rows > 0"))
    backfilled_df = join_skew_aware(
        labels_df.filter(is_missing),
        proposals_df.filter("n_known > 0"),
        key_columns,
        "inner",
        row_counts=proposals_df,
    )
    return backfilled_df.select(
        ROW_ORDER,
        *key_columns,
        col("best.label").alias("proposed"),
        col("best.count").alias("n_supporting"),
        (col("best.count") / col("n_known")).alias("support_share"),
    )

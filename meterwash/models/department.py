"""Department prediction for unallocated records, trained on the allocated ones.

Records that share a context (a grouping key such as owner, or account, product and region) usually
share a department. Each context votes with the department distribution of its training records,
and its weight grows with the record count. The set of contexts is selected by leave-one-out
accuracy on the training set, so fine-grained contexts are used only if they improve accuracy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    count_if,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from meterwash.functions.vocabulary import UNALLOCATED
from meterwash.models.holdout import HOLDOUT, TRAINING, assign_holdout_split
from meterwash.operators.joins import join_skew_aware
from meterwash.schema import ROW_ORDER
from meterwash.sources.scratch import materialize

FEATURES = ("account_clean", "tag_owner_clean", "sku_clean", "region_clean")
CONTEXTS = {
    "by_owner": ("tag_owner_clean",),
    "by_account_owner": ("account_clean", "tag_owner_clean"),
    "by_account_product": ("account_clean", "sku_clean"),
    "by_deployment": ("account_clean", "sku_clean", "region_clean"),
}
CANDIDATE_CONTEXT_SETS = (("by_owner",), tuple(CONTEXTS))

# Smoothing term: a context with this many training records has a vote weight of 0.5.
VOTE_SMOOTHING_RECORDS = 1.0
# Weight of the class prior, which determines the prediction when all of a record's contexts are unseen.
PRIOR_VOTE = 1e-3
MAX_DEPARTMENTS = 200


def predict_department(clean_df: DataFrame) -> DataFrame:
    """Return the ``predicted`` department and its ``confidence`` (vote share) for unallocated and holdout records."""
    department = col("department_clean")
    is_training = col("subset") == TRAINING
    subset = when(department == UNALLOCATED, "unallocated").otherwise(
        assign_holdout_split()
    )
    features_df = materialize(
        clean_df.select(ROW_ORDER, subset.alias("subset"), department, *FEATURES)
    )
    inference_df = features_df.filter(~is_training)
    output_columns = (
        ROW_ORDER,
        "subset",
        "department_clean",
        "predicted",
        "confidence",
    )

    class_counts = _count_by_department(features_df.filter(is_training))
    if not class_counts:
        null_predictions = {
            "predicted": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return inference_df.withColumns(null_predictions).select(*output_columns)
    prior = lit(
        [
            PRIOR_VOTE * count / sum(class_counts.values())
            for count in class_counts.values()
        ]
    )

    # Identical features give identical votes, so score each distinct feature combination (profile) only once.
    counts = array(
        *(count_if(is_training & (department == name)) for name in class_counts)
    )
    profiles_df = materialize(
        features_df.groupBy(*FEATURES).agg(
            F.count("*").alias("n_rows"), counts.alias("counts")
        )
    )
    profiles_df = materialize(_with_context_counts(profiles_df, len(class_counts)))
    hits = profiles_df.agg(
        *(
            F.sum(_leave_one_out_hits(contexts, prior))
            for contexts in CANDIDATE_CONTEXT_SETS
        )
    ).first()

    votes = col("votes")
    predictions_df = profiles_df.withColumn(
        "votes", _compute_votes(CANDIDATE_CONTEXT_SETS[hits.index(max(hits))], prior)
    ).select(
        *FEATURES,
        lit(list(class_counts))[_argmax(votes)].alias("predicted"),
        (array_max(votes) / _array_sum(votes)).alias("confidence"),
    )
    return join_skew_aware(
        inference_df, materialize(predictions_df), FEATURES, row_counts=profiles_df
    ).select(*output_columns)


def holdout_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the prediction accuracy on the holdout set, or None if it is empty."""
    is_correct = col("predicted") == col("department_clean")
    return (
        predictions_df.filter(col("subset") == HOLDOUT)
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )


def _count_by_department(training_df: DataFrame) -> dict[str, int]:
    counts = (
        training_df.groupBy("department_clean")
        .count()
        .orderBy("department_clean")
        .take(MAX_DEPARTMENTS + 1)
    )
    if len(counts) > MAX_DEPARTMENTS:
        raise ValueError(
            f"Cannot tell more than {MAX_DEPARTMENTS} departments apart; is the column standardised?"
        )
    return dict(counts)


def _with_context_counts(profiles_df: DataFrame, n_departments: int) -> DataFrame:
    summed_counts = array(
        *(F.sum(col("counts")[index]) for index in range(n_departments))
    )
    enriched_df = profiles_df
    for name, keys in CONTEXTS.items():
        context_df = materialize(
            profiles_df.groupBy(*keys).agg(
                summed_counts.alias(name), F.count("*").alias("n_rows")
            )
        )
        enriched_df = join_skew_aware(
            enriched_df, context_df.drop("n_rows"), keys, row_counts=context_df
        )
    return enriched_df


def _compute_votes(
    contexts: Sequence[str], prior: Column, left_out_index: Column | None = None
) -> Column:
    """Return the votes per department, optionally excluding one training record of department ``left_out_index``."""

    def add_vote(votes: Column, counts: Column) -> Column:
        if left_out_index is not None:
            counts = transform(
                counts,
                lambda count, index: count - (index == left_out_index).cast("int"),
            )
        totals = array_repeat(_array_sum(counts) + VOTE_SMOOTHING_RECORDS, size(votes))
        return zip_with(
            votes,
            zip_with(counts, totals, lambda count, total: count / total),
            lambda a, b: a + b,
        )

    return aggregate(array(*contexts), prior, add_vote)


def _leave_one_out_hits(contexts: Sequence[str], prior: Column) -> Column:
    def count_hits(count: Column, index: Column) -> Column:
        return when(
            (count > 0) & (_argmax(_compute_votes(contexts, prior, index)) == index),
            count,
        ).otherwise(0)

    return _array_sum(transform("counts", count_hits))


def _argmax(votes: Column) -> Column:
    return array_position(votes, array_max(votes)) - 1


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)

"""Training/holdout split for labelled records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from meterwash.schema import ROW_ORDER

TRAINING, HOLDOUT = "training", "holdout"


def assign_holdout_split(hold_out_every: int = 5) -> Column:
    """Assign each record to the training or holdout set. Deterministic, as it depends only on ``row_order``."""
    return when(col(ROW_ORDER) % hold_out_every == 0, HOLDOUT).otherwise(TRAINING)

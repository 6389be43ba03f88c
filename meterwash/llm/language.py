"""Language identification by sparse logistic regression on the TF-IDF of character n-grams.

Document frequencies are computed over all labelled texts, and texts are classified without truncation.
Only the weights are fitted on a sample, whose size is capped by ``TrainingConfig.max_rows``.
"""

import sys
import unicodedata
from dataclasses import asdict, dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterwash.llm.frames import pack_row, unpack_row
from meterwash.llm.ftrl import Ftrl, FtrlSettings, fit_temperature, softmax
from meterwash.llm.workers import (
    Batches,
    map_batches,
    sizes_to_offsets,
    ship_package,
    slice_batches,
)

UNDETERMINED = "und"

# An odd multiplier near 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SAMPLING_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text's character n-grams, up to length ``max_order``, into ``hash_bits``-bit feature indices.

    The text is lowercased, and each run of characters other than letters and combining marks becomes one space.
    """

    max_order: int = 4
    hash_bits: int = 18

    @property
    def size(self) -> int:
        """The number of features."""
        return 1 << self.hash_bits

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of a text and their counts. Both are empty if the text has no letters."""
        code_points = np.frombuffer(
            f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
        )
        categories = _unicode_categories().take(code_points)
        in_word = categories == ord("L")
        if not in_word.any():
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        in_word |= categories == ord("M")
        code_points = np.where(in_word, code_points, ord(" "))[
            in_word | np.append(True, in_word[:-1])
        ]
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.max_order):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + code_points[offset:])
                * _HASH_MULTIPLIER
            )
        return np.unique(
            np.concatenate(hashes) >> (32 - self.hash_bits), return_counts=True
        )

    def vector(
        self, text: str | None, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's features and their L2-normalized TF-IDF values, using sublinear (log) term frequency."""
        features, counts = self.counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        return features, values / (np.linalg.norm(values) or 1)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a language identification model.

    Weights are fitted on at most ``max_rows`` distinct labelled texts, sampled by hash with an equal quota
    per language. One in every ``calibrate_every`` is held out to fit the temperature. A model has at most
    ``ngrams.size`` weights per language, and more than ``max_languages`` distinct labels raise an error.
    """

    ngrams: NgramHasher = NgramHasher()
    ftrl: FtrlSettings = FtrlSettings()
    max_rows: int = 8000
    epochs: int = 2
    calibrate_every: int = 5
    max_languages: int = 256


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model. ``weight_rows`` maps features to rows of ``weights``; unused features map to all-zero row 0."""

    languages: tuple[str, ...]
    ngrams: NgramHasher
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        features, values = self.ngrams.vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0
        logits = values @ self.weights.take(self.weight_rows.take(features), axis=0)
        probabilities = softmax(logits.astype(np.float64) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table of each ``feature``, its ``idf``, and its per-language ``weights``, if any."""
        is_used = self.weight_rows > 0
        offsets = pa.array(sizes_to_offsets(is_used * len(self.languages)), pa.int32())
        weights = pa.ListArray.from_arrays(
            offsets, self.weights[self.weight_rows[is_used]].ravel()
        )
        table = pa.table(
            {"feature": np.arange(len(self.idf)), "idf": self.idf, "weights": weights}
        )
        metadata = {
            "languages": self.languages,
            "ngrams": asdict(self.ngrams),
            "temperature": self.temperature,
        }
        spark.createDataFrame(table).withMetadata("weights", metadata).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`. Its predictions are identical to the original's."""
        model_df = spark.read.parquet(path)
        metadata = model_df.schema["weights"].metadata
        table = model_df.toArrow().sort_by("feature")
        languages = tuple(metadata["languages"])
        idf = table["idf"].to_numpy()
        active_features = np.flatnonzero(
            pc.list_value_length(table["weights"]).to_numpy()
        )
        weights = _build_sparse_weights(
            active_features,
            pc.list_flatten(table["weights"]).to_numpy(),
            len(idf),
            len(languages),
        )
        return cls(
            languages,
            NgramHasher(**metadata["ngrams"]),
            idf,
            *weights,
            metadata["temperature"],
        )


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model using only the ``text`` and ``lang`` columns.

    Rows with a null in either column are dropped, and texts with no letters contribute no features.
    The result is independent of row order and partitioning.
    """
    labelled_df = labelled_df.select("text", col("lang").cast("string")).dropna()
    label_counts = dict(
        labelled_df.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(label_counts) > config.max_languages:
        raise ValueError(f"The labels name more than {config.max_languages} languages")
    languages = tuple(sorted(label_counts))
    idf = _compute_idf(labelled_df, config.ngrams)

    def fit(batches: Batches) -> Batches:
        learner = Ftrl(len(idf), len(languages), config.ftrl)
        logits = []
        labels = []
        for row in chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "text")
        ):
            (features, values), label = config.ngrams.vector(
                row["text"], idf
            ), languages.index(row["lang"])
            if not row["calibrates"]:
                learner.learn(features, values, label)
            elif len(features):
                logits.append(values @ learner.weights(features))
                labels.append(label)
        active_features = learner.active_features()
        temperature = fit_temperature(np.array(logits), np.array(labels))
        yield pa.record_batch(
            {
                "features": [active_features],
                "weights": [learner.weights(active_features).ravel()],
                "temperature": [temperature],
            }
        )

    features, weights, temperature = [], [], 1.0
    if languages:
        schema = "features array<bigint>, weights array<float>, temperature double"
        [(features, weights, temperature)] = map_batches(
            _build_training_stream(labelled_df, label_counts, config), fit, schema
        ).collect()
    weight_rows, weights = _build_sparse_weights(
        features, weights, len(idf), len(languages)
    )
    return LanguageModel(
        languages, config.ngrams, idf, weight_rows, weights, temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's ``text``.

    Null texts and texts with no letters get ``und`` with a score of 0, as do all texts if the model was trained
    without labels. Ties go to the language that sorts first. Duplicate rows get the same result.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(broadcast_model.value.predict, texts.fillna("")),
            columns=["lang", "score"],
        )

    predictions = pack_row(docs, predict("text").alias("best"))
    return unpack_row(predictions, lang_pred=col("best.lang"), score=col("best.score"))


def _build_sparse_weights(
    active_features: ArrayLike,
    flat_weights: ArrayLike,
    n_features: int,
    n_languages: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a model's ``weight_rows`` and ``weights`` from its active features and their flattened weights."""
    weight_rows = np.zeros(n_features, np.int32)
    weight_rows[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.zeros((len(active_features) + 1, n_languages), np.float32)
    weights[1:] = np.reshape(flat_weights, (len(active_features), n_languages))
    return weight_rows, weights


def _compute_idf(labelled_df: DataFrame, hasher: NgramHasher) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every feature. Each task emits one count per feature."""

    def count_doc_freqs(batches: Batches) -> Batches:
        # The extra last entry holds the number of texts that have any features.
        doc_freqs = np.zeros(hasher.size + 1, np.int64)
        for batch in slice_batches(batches, "text"):
            doc_features = [
                hasher.counts(text)[0] for text in batch["text"].to_pylist()
            ]
            doc_freqs += np.bincount(
                np.concatenate(doc_features), minlength=len(doc_freqs)
            )
            doc_freqs[-1] += sum(len(features) > 0 for features in doc_features)
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "n_texts": doc_freqs[seen_features]}
        )

    partial_counts = map_batches(
        labelled_df.select("text"), count_doc_freqs, "feature bigint, n_texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(hasher.size + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _build_training_stream(
    labelled_df: DataFrame, label_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Return the capped sample in one partition: training rows reordered for each epoch, then calibration rows."""
    quota = config.max_rows / len(label_counts)
    n_rows = create_map(*map(lit, chain.from_iterable(label_counts.items())))[
        col("lang")
    ]
    # Uniform between 0 and the language's row count, so roughly `quota` texts per language fall below the quota.
    sample_key = (
        pmod(xxhash64("text"), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * n_rows
    )
    candidates = (
        labelled_df.withColumn("draw", sample_key).where(col("draw") < quota).distinct()
    )
    sample = candidates.orderBy("draw", "lang").limit(config.max_rows)

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    n_epochs = when(col("calibrates"), 1).otherwise(config.epochs)
    return (
        sample.withColumn("calibrates", row_number % config.calibrate_every == 0)
        .repartition(1)
        .withColumn("epoch", explode(sequence(lit(1), n_epochs)))
        .sortWithinPartitions("calibrates", "epoch", xxhash64("epoch", "draw", "lang"))
        .select("text", "lang", "calibrates")
    )


@cache
def _unicode_categories() -> np.ndarray:
    """Return a lookup table from each code point to the first letter of its Unicode category."""
    major_categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.frombuffer(major_categories.encode(), np.uint8)

"""Test language identification by held-out accuracy. The small corpora use synthetic languages."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterwash.llm import queries
from meterwash.llm.ftrl import Ftrl, FtrlSettings, fit_temperature, softmax
from meterwash.llm.language import (
    LanguageModel,
    NgramHasher,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.support import documents, with_colliding_columns
from tests.support import assert_same_rows, collect_dicts

SYLLABLES = {"aa": "ka ki ku ta", "bb": "ak ik uk at", "cc": "жа ло ми ну"}


def random_language_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def make_labelled_df(spark, examples):
    return with_colliding_columns(
        spark.createDataFrame(examples, "text string, lang string")
    )


def test_l1_penalty_keeps_only_informative_features():
    rng = np.random.default_rng(14)
    learner = Ftrl(500, 2, FtrlSettings(l1=3))
    for label in rng.integers(0, 2, 600):
        learner.learn(
            np.array([label, rng.integers(2, 500)]), np.ones(2, np.float32), label
        )
    assert learner.active_features().tolist() == [0, 1]
    assert learner.weights(np.array([0, 1])).argmax(axis=1).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(15)
    logits = rng.normal(size=(5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_sampling_keeps_rare_language_and_edge_cases_get_predictions(spark):
    rng = random.Random(16)
    config = TrainingConfig(max_rows=90)
    examples = [
        (random_language_text(rng, lang, 20), lang)
        for lang in ["aa"] * 600 + ["bb"] * 100 + ["cc"] * 6
    ]
    examples += [
        (None, "aa"),
        ("", "bb"),
        ("123", "cc"),
        ("unlabelled", None),
        *examples[:1] * 50,
    ]
    model = train_language_model(make_labelled_df(spark, examples), config)
    reordered_model = train_language_model(
        make_labelled_df(spark, examples[::-1]).repartition(5), config
    )
    assert (
        np.array_equal(model.weights, reordered_model.weights)
        and model.temperature == reordered_model.temperature
    )

    expected = [
        (i, random_language_text(rng, lang, 8), lang)
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    expected += [
        (None, text, "und") for text in (None, "", "12 -- 😀", "\u0301")
    ] + expected[:1] * 2
    expected += [
        (
            1,
            f"{random_language_text(rng, 'aa', 5000)} {random_language_text(rng, 'cc', 200_000)}",
            "cc",
        )
    ]
    predictions = collect_dicts(
        identify_languages(documents(spark, (row[:2] for row in expected)), model)
    )
    assert_same_rows(
        [(row["doc_id"], row["text"], row["lang_pred"]) for row in predictions],
        expected,
    )
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 1 / 3 < row["score"] <= 1
        for row in predictions
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_training_with_zero_one_or_too_many_languages(spark):
    assert train_language_model(make_labelled_df(spark, [])).predict("kakiku") == (
        "und",
        0.0,
    )
    assert train_language_model(make_labelled_df(spark, [("", "aa")])).predict(
        "kakiku"
    ) == ("aa", 1.0)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            make_labelled_df(spark, [("a", "aa"), ("b", "bb")]),
            TrainingConfig(max_languages=1),
        )


def test_held_out_accuracy_and_calibration_on_sample_data(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "documents").select(
        "doc_id", col("lang").alias("truth")
    )
    predictions = collect_dicts(
        queries.language_id(spark, medium_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    accuracy = np.mean([row["lang_pred"] == row["truth"] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.04
    )


@pytest.mark.parametrize("languages", [list(SYLLABLES), ["aa"], []])
def test_save_and_load_preserves_predictions(spark, tmp_path, languages):
    rng = random.Random(17)
    model_dir = str(tmp_path / "model")
    examples_df = make_labelled_df(
        spark, [(random_language_text(rng, lang, 20), lang) for lang in languages * 10]
    )
    model = train_language_model(
        examples_df, TrainingConfig(NgramHasher(max_order=3, hash_bits=12))
    )
    model.save(spark, model_dir)
    texts = [
        None,
        "never seen",
        *(random_language_text(rng, lang, 2) for lang in SYLLABLES),
    ]
    assert list(map(LanguageModel.load(spark, model_dir).predict, texts)) == list(
        map(model.predict, texts)
    )

"""Tests for the text CNN classifier and the toxicity filter. All texts and "insults" are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from motecast.llm import text_cnn
from motecast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    SampleBounds,
    ToxicityFilter,
    calibrate,
)
from motecast.scratch import create_local_table
from tests.llm.corpus import collect_by_id, with_clashing_columns, generate_words

SMALL_TRAINING_CONFIG = text_cnn.TrainingSettings(buckets=1 << 12)
VOCABULARY = generate_words("plain", 300)
INSULTS = ["grobnik", "flürp", "snarfle"]
DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"


def generate_sentence(rng, *phrases):
    words = rng.choices(VOCABULARY, k=rng.randrange(5, 40))
    for phrase in phrases:
        words.insert(rng.randrange(len(words) + 1), phrase)
    return " ".join(words)


def fit_model(texts, labels):
    return text_cnn.fit(
        text_cnn.tokenize_and_hash(pa.array(texts)).rows(),
        np.array(labels),
        SMALL_TRAINING_CONFIG,
    )


def predict_scores(model, texts):
    return text_cnn.predict(
        model, text_cnn.tokenize_and_hash(pa.array(texts, pa.string()))
    )


@pytest.fixture(scope="module")
def toxicity_filter(spark):
    rng = random.Random(0)
    toxic_flags = [int(doc_id % 4 == 0) for doc_id in range(1200)]
    docs = [
        (doc_id, generate_sentence(rng, *rng.sample(INSULTS, label)), "en")
        for doc_id, label in enumerate(toxic_flags)
    ]
    docs += [(None, "no id", "en"), (2000, None, None), docs[0]]
    labels = [
        *enumerate(toxic_flags),
        (0, 0),
        (2000, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (5000, 1),
    ]
    tables = create_local_table(spark, docs, DOCUMENTS), create_local_table(
        spark, labels, LABELS
    )
    return ToxicityFilter.fit(
        *map(with_clashing_columns, tables),
        bounds=SampleBounds(rows=500),
        training=SMALL_TRAINING_CONFIG,
    )


def test_multi_word_filters_learn_word_order():
    rng = random.Random(1)
    labels = [i % 2 for i in range(1600)]
    texts = [
        generate_sentence(rng, "go away" if label else "away go") for label in labels
    ]
    holdout_scores = predict_scores(
        fit_model(texts[:1200], labels[:1200]), texts[1200:]
    )
    assert np.mean((holdout_scores >= 0.5) == labels[1200:]) > 0.95


def test_batched_scores_match_per_text_reference_convolution():
    rng = random.Random(2)
    texts = [generate_sentence(rng, *INSULTS[: i % 2]) for i in range(100)]
    model = fit_model(texts, [i % 2 for i in range(100)])
    batch = [
        *texts[:6],
        "",
        " ".join(rng.choices(VOCABULARY, k=20_000)),
        INSULTS[0],
        None,
    ]

    def compute_reference_score(text):
        hashes = text_cnn.tokenize_and_hash(pa.array([text], pa.string())).values
        vectors = model.embeddings[
            text_cnn.embedding_rows(hashes, len(model.embeddings))
        ].sum(axis=0)
        padded = np.pad(vectors, ((0, model.width), (0, 0)))
        windows = [
            padded[start : start + model.width].ravel() for start in range(len(hashes))
        ]
        feature_maps = (
            np.reshape(windows, (-1, model.filters.shape[1])) @ model.filters.T
            + model.filter_bias
        )
        return 1 / (
            1
            + np.exp(
                -(
                    feature_maps.max(axis=0, initial=0) @ model.output
                    + model.output_bias[0]
                )
            )
        )

    assert predict_scores(model, batch) == pytest.approx(
        [compute_reference_score(text) for text in batch], abs=1e-4
    )


def test_classifies_unseen_texts_with_language_independent_scores(
    spark, toxicity_filter
):
    rng = random.Random(3)
    texts = [
        generate_sentence(rng, *[f"«{rng.choice(INSULTS).upper()}!»"] * (doc_id % 2))
        for doc_id in range(200)
    ]
    rows = [
        (doc_id, text, lang)
        for doc_id, text in enumerate(texts)
        for lang in ("en", "xx")
    ]
    predictions = toxicity_filter.judge(
        create_local_table(spark, rows, DOCUMENTS)
    ).collect()
    assert np.mean([row.rejected == row.doc_id % 2 for row in predictions]) > 0.98
    assert len({(row.doc_id, round(row.score, 5)) for row in predictions}) == len(texts)
    assert {row.threshold for row in predictions if row.lang == "xx"} == {
        DEFAULT_THRESHOLD
    }
    assert list(collect_by_id(toxicity_filter.thresholds.table)) == ["en"]


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(
    spark, toxicity_filter
):
    long_text = " ".join(VOCABULARY * 1000)
    rows = [
        (1, None, None),
        (2, "", "en"),
        (2, "", "en"),
        (None, "?!", "en"),
        (3, long_text, "en"),
    ]
    docs = with_clashing_columns(
        create_local_table(
            spark, [*rows, (4, f"{long_text} {INSULTS[0]}", None)], DOCUMENTS
        )
    )
    clean_docs = toxicity_filter.keep_clean(docs)
    assert clean_docs.columns == docs.columns
    assert [tuple(row) for row in clean_docs.select("doc_id", "score").collect()] == [
        (row[0], "extra") for row in rows
    ]
    assert all(
        0 <= row.score <= 1
        for row in toxicity_filter.judge(docs).select("score").collect()
    )


def test_calibration_selects_optimal_threshold_closest_to_default_per_language(spark):
    scores_by_lang = {"low": (0.105, 0.405), "high": (0.805, 0.99), "easy": (0.0, 1.0)}
    rows = [
        (lang, label, score)
        for lang, scores in scores_by_lang.items()
        for label, score in enumerate(scores)
    ] * 20
    rows += [("rare", 0, 0.1), ("rare", 1, 0.2)]
    thresholds = calibrate(
        create_local_table(spark, rows, "lang string, label int, score double")
    )
    assert collect_by_id(thresholds) == {
        "low": (0.4,),
        "high": (0.81,),
        "easy": (DEFAULT_THRESHOLD,),
    }


def test_rejects_nothing_without_training_data(spark):
    empty_docs = create_local_table(spark, [], DOCUMENTS)
    untrained_filter = ToxicityFilter.fit(
        empty_docs,
        create_local_table(spark, [], LABELS),
        training=SMALL_TRAINING_CONFIG,
    )
    assert untrained_filter.judge(empty_docs).collect() == []
    assert (
        untrained_filter.keep_clean(
            create_local_table(spark, [(1, INSULTS[0], "en")], DOCUMENTS)
        ).count()
        == 1
    )

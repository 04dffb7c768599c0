"""Tests for raking invariants and for sampling to target mixture proportions."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from motecast.llm.mixing import (
    Mixture,
    TemperatureTarget,
    add_mixture_selection,
    profile_documents,
    rake,
    sample_mixture,
)
from motecast.scratch import create_local_table
from tests.llm.corpus import collect_by_id, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
LEVELS = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
UNIFORM_WEIGHTS = np.ones(2)


def compute_weighted_shares(pdf, column, weight):
    totals = (pdf.n_tokens * weight).groupby(pdf[column].fillna("none")).sum()
    return (totals / totals.sum()).to_dict()


@pytest.fixture(scope="module")
def profiles(spark):
    """Return document profiles skewed towards one source, with language correlated with source."""
    rng = np.random.default_rng(0)
    sources = rng.choice(
        ["web", "books", "code", "tiny", None], 30_000, p=[0.6, 0.2, 0.1, 0.05, 0.05]
    )
    langs = np.where(
        rng.random(len(sources)) < np.where(sources == "web", 0.8, 0.4), "en", "fr"
    )
    topics = rng.choice(["news", "law"], len(sources))
    token_counts = rng.integers(1, 200, len(sources))
    rows = zip(range(len(sources)), sources, langs, topics, token_counts)
    return create_local_table(
        spark,
        rows,
        "doc_id long, source string, lang string, topic string, n_tokens long",
    )


def test_raking_matches_marginals_and_preserves_odds_ratio():
    token_counts = np.array([600.0, 200, 100, 100])
    sampled = (
        token_counts
        * rake(token_counts, LEVELS, [UNIFORM_WEIGHTS, np.array([3.0, 2])], budget=200)
    ).reshape(2, 2)
    assert sampled.sum(axis=1) == pytest.approx([100, 100]) and sampled.sum(
        axis=0
    ) == pytest.approx([120, 80])
    assert sampled[0, 0] * sampled[1, 1] / (
        sampled[0, 1] * sampled[1, 0]
    ) == pytest.approx(3)


def test_level_with_insufficient_tokens_is_fully_sampled():
    probabilities = rake(
        np.array([900.0, 100]), [np.arange(2)], [UNIFORM_WEIGHTS], budget=550
    )
    assert probabilities == pytest.approx([0.5, 1])


def test_first_target_takes_precedence_on_conflict():
    weights = [np.array([4.0, 1]), np.array([1.0, 4])]
    probabilities = rake(
        np.array([500.0, 500]), [np.arange(2)] * 2, weights, budget=100
    )
    assert probabilities == pytest.approx([0.16, 0.04])


def test_sample_matches_explicit_and_temperature_targets(profiles):
    source_weights = {"web": 4, "books": 3, "code": 2, "tiny": 0, None: 1}
    targets = {
        "source": source_weights,
        "lang": TemperatureTarget(0),
        "topic": TemperatureTarget(1),
    }
    mixture = Mixture(targets, token_share=0.3)
    pdf = add_mixture_selection(profiles, mixture).toPandas()
    expected_shares = {
        "source": {"web": 0.4, "books": 0.3, "code": 0.2, "tiny": 0, "none": 0.1},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": compute_weighted_shares(pdf, "topic", 1),
    }
    for column, expected in expected_shares.items():
        assert compute_weighted_shares(pdf, column, pdf.probability) == pytest.approx(
            expected, abs=1e-6
        )
        assert compute_weighted_shares(pdf, column, pdf.selected) == pytest.approx(
            expected, abs=0.02
        )
    assert np.average(pdf.probability, weights=pdf.n_tokens) == pytest.approx(0.3)
    repartitioned_sample = (
        add_mixture_selection(profiles.repartition(5), mixture)
        .where("selected")
        .toPandas()
    )
    assert set(repartitioned_sample.doc_id) == set(pdf.doc_id[pdf.selected])


def test_values_beyond_max_values_share_one_target(profiles):
    pdf = add_mixture_selection(
        profiles,
        Mixture({"source": TemperatureTarget(0, max_values=2)}, token_share=0.3),
    ).toPandas()
    shares = compute_weighted_shares(pdf, "source", pdf.probability)
    assert [shares["web"], shares["books"]] == pytest.approx([1 / 3, 1 / 3])


def test_profiling_counts_words_and_detects_topics_in_full_text(spark):
    texts = [
        None,
        "",
        " \n",
        " two\twords ",
        "word " * 500_000 + "Copyright",
        "see https://example.org",
    ]
    docs = create_local_table(
        spark,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    expected = [
        ("general", 0),
        ("general", 0),
        ("general", 0),
        ("general", 2),
        ("legal", 500_001),
        ("computing", 2),
    ]
    assert collect_by_id(
        profile_documents(docs).select("doc_id", "topic", "n_tokens")
    ) == dict(enumerate(expected))


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, profiles):
    full_mixture = Mixture(
        dict.fromkeys(["source", "lang", "topic"], TemperatureTarget(0.5)),
        token_share=1,
    )
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (2, None, "web", "en"),
        (None, "c", "web", "en"),
    ]
    docs = with_clashing_columns(create_local_table(spark, rows, DOCUMENTS_SCHEMA))
    sampled = sample_mixture(docs, full_mixture)
    assert sampled.columns == docs.columns
    assert collect_by_id(sampled.select("doc_id", "topic")) == {
        1: ("extra",),
        2: ("extra",),
    }
    assert sample_mixture(docs.limit(0), full_mixture).collect() == []
    assert (
        add_mixture_selection(
            profiles.limit(9).withColumn("n_tokens", lit(None).cast("long")),
            full_mixture,
        ).count()
        == 9
    )


def test_mixture_rejects_too_many_combinations_at_construction():
    with pytest.raises(ValueError, match="combinations"):
        Mixture(
            dict.fromkeys("abc", TemperatureTarget(1, max_values=1000)), token_share=0.5
        )

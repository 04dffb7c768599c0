"""Tests for the corpus queries against the sample tables."""

import base64
import hashlib
import html
import re

import numpy as np
import pytest

from motecast.llm import queries
from motecast.llm.exact_dedup import DUPLICATE_GROUPS_SQL
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import collect_by_id
from tests.llm.test_near_dedup import expected_components
from tests.llm.test_packing import assert_contiguous_offsets


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.exact_duplicate_documents, DUPLICATE_GROUPS_SQL),
    ],
    ids=["urls", "copies"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark, test_data):
    dataset_dir = str(test_data / "sf0.1")
    scored_df = queries.toxicity_scores(spark, dataset_dir).join(
        queries.read(spark, dataset_dir, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    positive_rate_by_label = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02


def test_page_texts_match_article_blocks(spark, data_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.read(spark, data_dir, "pages").collect()
    }
    texts = collect_by_id(queries.page_texts(spark, data_dir).drop("url"))
    assert texts == {page_id: (text, len(text)) for page_id, text in expected.items()}


def test_near_duplicates_match_brute_force(spark, test_data):
    dataset_dir = str(test_data / "sf0.001")
    expected = expected_components(
        queries.read(spark, dataset_dir, "documents").select("doc_id", "text").collect()
    )
    assert (
        collect_by_id(queries.near_duplicate_documents(spark, dataset_dir)) == expected
    )


def test_embedding_link_counts_match_brute_force(spark, data_dir):
    rows = queries.read(spark, data_dir, "embeddings").collect()
    unit_vectors = np.array(
        [row.embedding / np.linalg.norm(row.embedding) for row in rows]
    )
    expected = {
        row.vec_id: (count - 1,)
        for row, count in zip(rows, (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1))
    }
    assert (
        collect_by_id(
            queries.near_duplicate_embeddings(spark, data_dir).select(
                "vec_id", "n_links"
            )
        )
        == expected
    )


def test_mixture_sampling_probabilities_match_target_token_share(spark, data_dir):
    mixture_pdf = queries.mixed_sources(spark, data_dir).toPandas()
    assert len(mixture_pdf) == queries.read(spark, data_dir, "documents").count()
    assert np.average(
        mixture_pdf.probability, weights=mixture_pdf.n_tokens
    ) == pytest.approx(queries.MIXTURE.token_share)


def test_archived_pages_have_correct_payload_size_and_digest(spark, data_dir):
    payloads = {
        row.page_id: row.html.encode()
        for row in queries.read(spark, data_dir, "pages").collect()
    }
    assert collect_by_id(
        queries.archived_pages(spark, data_dir).select(
            "page_id", "payload_bytes", "payload_digest"
        )
    ) == {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    }


def test_packing_is_within_one_sequence_of_lower_bound(spark, data_dir):
    rows = queries.packed_sequences(spark, data_dir).collect()
    min_sequences = -(-sum(row.length for row in rows) // queries.SEQUENCE_TOKENS)
    assert assert_contiguous_offsets(rows, queries.SEQUENCE_TOKENS) <= min_sequences + 1

"""Toxicity filtering with a convolutional classifier and a rejection threshold calibrated per language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from motecast.llm import text_cnn
from motecast.llm.batches import split_batches
from motecast.llm.keys import select_id_and_content
from motecast.llm.sketching import shingle_sets
from motecast.operators.joins import Lookup
from motecast.operators.reshape import union_all
from motecast.scratch import materialize_columns, materialize_as_literal

DEFAULT_THRESHOLD = 0.7
# Hold out one in this many labelled rows from training, so that small corpora still have calibration data.
_CALIBRATION_STRIDE = 8
_SCORE_STEPS = 100


@dataclass(frozen=True)
class SampleBounds:
    """Per-class size limits for the training sample. Only this sample is collected to the driver."""

    rows: int = 6000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class ToxicityFilter:
    """A fitted network and a calibrated ``threshold`` for each ``lang`` with enough labels."""

    network: Broadcast
    thresholds: Lookup
    text_col: str
    lang_col: str

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
        label_col: str = "toxic",
        bounds: SampleBounds = SampleBounds(),
        training: text_cnn.TrainingSettings = text_cnn.TrainingSettings(),
    ) -> "ToxicityFilter":
        """Train on a bounded sample of the labelled documents and calibrate thresholds on the rest.

        Labels other than 0 and 1 and labels with a null id are ignored; conflicting labels resolve to 1.
        If either class has no examples, as with empty input, the filter rejects nothing.
        """
        valid_labels_df = labels_df.where(
            col(label_col).isin(0, 1) & col(id_col).isNotNull()
        )
        label_lookup = Lookup(
            valid_labels_df.groupBy(col(id_col).cast("long").alias("id")).agg(
                F.max(label_col).alias("label")
            )
        )
        train_labels_df = broadcast(_sample_examples(label_lookup.table, bounds.rows))
        train_df = select_id_and_content(docs_df, id_col, text_col).join(
            train_labels_df, "id"
        )
        network = text_cnn.fit(*_training_texts(train_df, bounds.text_bytes), training)
        network_broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(network))

        texts_df = docs_df.select(
            col(id_col).alias("id"),
            col(lang_col).alias("lang"),
            col(text_col).alias("text"),
        )
        calibration_df = texts_df.join(train_labels_df, "id", "left_anti").join(
            label_lookup.hinted, "id"
        )
        thresholds_df = calibrate(
            calibration_df.select(
                "lang", "label", _score(network_broadcast, col("text")).alias("score")
            )
        )
        return cls(network_broadcast, Lookup(thresholds_df), text_col, lang_col)

    def judge(self, docs_df: DataFrame) -> DataFrame:
        """Add or overwrite the ``score``, ``threshold`` and ``rejected`` columns.

        The score ranges from 0 to 1 and depends only on the full text; null and empty texts are scored as
        having no words. A row is rejected if ``score >= threshold``. A null or uncalibrated language uses
        ``DEFAULT_THRESHOLD``. Duplicate rows and rows with a null id are scored like any other.
        """
        result_cols = ["score", "threshold", "rejected"]
        passthrough_cols = [
            col("row")[name].alias(name)
            for name in docs_df.columns
            if name.lower() not in result_cols
        ]
        return self._judged(docs_df).select(*passthrough_cols, *result_cols)

    def keep_clean(self, docs_df: DataFrame) -> DataFrame:
        """Filter out the rows that ``judge`` rejects, leaving the input columns unchanged."""
        return self._judged(docs_df).where("NOT rejected").select("row.*")

    def _judged(self, docs_df: DataFrame) -> DataFrame:
        keyed_df = docs_df.select(
            struct("*").alias("row"), col(self.lang_col).alias("lang")
        )
        return (
            self.thresholds.join_to(keyed_df, ["lang"], "left")
            .fillna({"threshold": DEFAULT_THRESHOLD})
            .withColumn("score", _score(self.network, col("row")[self.text_col]))
            .withColumn("rejected", col("score") >= col("threshold"))
        )


def calibrate(scored_df: DataFrame, min_per_class: int = 20) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang``, given ``score`` and ``label`` columns.

    Candidates range from 0.05 to 0.95 in steps of 0.01, and ties go to the one nearest the default.
    Languages with fewer than ``min_per_class`` rows of either class are omitted.
    """
    score_bin = floor(col("score") * _SCORE_STEPS).alias("step")
    histogram_df = scored_df.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), count("*").alias("all")
    )
    lang_stats_df = histogram_df.groupBy("lang").agg(
        collect_list(struct("step", "toxic", "all")).alias("bins"),
        F.sum("toxic").alias("toxic"),
        F.sum(col("all") - col("toxic")).alias("clean"),
    )
    candidates_df = lang_stats_df.where(
        least("toxic", "clean") >= min_per_class
    ).withColumn("cut", explode(sequence(lit(5), lit(_SCORE_STEPS - 5))))

    def count_rejected(count_field: str) -> Column:
        rejected_bins = F.filter("bins", lambda entry: entry["step"] >= col("cut"))
        return aggregate(
            rejected_bins,
            lit(0).cast("long"),
            lambda acc, entry: acc + entry[count_field],
        )

    f1 = 2 * count_rejected("toxic") / (count_rejected("all") + col("toxic"))
    tie_breaker = -F.abs(col("cut") - round(DEFAULT_THRESHOLD * _SCORE_STEPS))
    return candidates_df.groupBy("lang").agg(
        (max_by("cut", struct(f1, tie_breaker, "cut")) / _SCORE_STEPS).alias(
            "threshold"
        )
    )


def _sample_examples(labels_df: DataFrame, rows_per_class: int) -> DataFrame:
    eligible_df = labels_df.withColumn("draw", xxhash64("id")).where(
        col("draw") % _CALIBRATION_STRIDE != 0
    )
    class_samples = (
        eligible_df.where(col("label") == label)
        .orderBy("draw", "id")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    return materialize_as_literal(union_all(class_samples))


def _training_texts(
    examples_df: DataFrame, bytes_per_class: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word hashes and labels of as many whole texts as fit the per-class byte budget.

    Likely near duplicates are removed; otherwise every word in a heavily duplicated toxic text would appear toxic.
    """
    sized_df = examples_df.withColumn("bytes", octet_length("content").cast("long"))
    materialized_df = materialize_columns(
        sized_df.where(col("bytes") <= bytes_per_class)
    )
    sizes_pdf = (
        materialized_df.select("label", "draw", "bytes")
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    hash_cutoffs = (
        sizes_pdf[sizes_pdf.groupby("label").bytes.cumsum() <= bytes_per_class]
        .groupby("label")
        .draw.max()
    )
    within_budget = lit(False)
    for label, hash_cutoff in hash_cutoffs.items():
        within_budget |= (col("label") == label) & (col("draw") <= hash_cutoff)

    hashed_examples = []
    for batch in split_batches(
        materialized_df.where(within_budget).toArrow().to_batches(), "content"
    ):
        shingles = shingle_sets(
            batch["content"].cast(pa.binary()).to_pylist(), width=5
        ).rows()
        dedup_keys = zip(
            batch["label"].tolist(), (row[:1].tobytes() for row in shingles)
        )
        hashed_examples += zip(
            batch["id"].tolist(),
            dedup_keys,
            text_cnn.tokenize_and_hash(batch["content"]).rows(),
        )
    words_by_key = {
        dedup_key: words
        for _, dedup_key, words in sorted(
            hashed_examples, key=lambda example: example[0]
        )
    }
    return list(words_by_key.values()), np.array([label for label, _ in words_by_key])


def _score(network_broadcast: Broadcast, text: Column) -> Column:
    @arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        network = text_cnn.Network(*network_broadcast.value)
        hashed_batches = (
            text_cnn.tokenize_and_hash(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})], "text")
        )
        return pa.array(
            np.concatenate(
                [[], *(text_cnn.predict(network, words) for words in hashed_batches)]
            )
        )

    return toxicity_score(text)

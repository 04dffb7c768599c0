"""Training data preparation: complete feature rows, chronological splits, class weights and scaling."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    stddev_pop,
    timestamp_add,
    when,
)

from motecast.domain import (
    FEATURES,
    LABEL,
    PLANT_COUNT,
    PM25,
    STATION,
    STATION_NAME,
    TIME,
    WEATHER,
)
from motecast.functions.calendar import calendar_columns
from motecast.ml.binned import BinnedRows, sample_by_id_hash
from motecast.ml.packed import BatchFunction, PackedRows, keyed, map_packed
from motecast.operators.reshape import VALUE, nullify_non_finite
from motecast.operators.running import flag_leading_fraction
from motecast.operators.slicing import SeriesSpec
from motecast.operators.windows import add_row_features
from motecast.plans.features import HISTORY_SERIES, lag_features
from motecast.scratch import materialize, materialize_columns, materialize_as_literal

SPLIT = "split"
WEIGHT = "weight"

# Trees sample rows per partition, so these constants affect the fitted model just as its seed does.
# Training rows use small partitions up to MANY_PARTITIONS; beyond that, partitions grow to FULL_PARTITION_ROWS.
SMALL_PARTITION_ROWS = 20_000
MANY_PARTITIONS = 256
FULL_PARTITION_ROWS = 2_000_000


def build_scorable_rows(station_hours: DataFrame) -> DataFrame:
    """Add lag and calendar features to the labelled history and drop rows with missing features.

    ``can_train`` flags rows that also have a valid label and no nulls in any history column.
    """
    history_df = nullify_non_finite(station_hours).dropna(subset=[STATION, TIME])
    is_complete = expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in history_df.columns)
    )
    can_train = (is_complete & col(LABEL).isin(0, 1)).alias("can_train")
    flagged_df = history_df.select(
        "row_id",
        STATION,
        STATION_NAME,
        TIME,
        PM25,
        *WEATHER,
        PLANT_COUNT,
        LABEL,
        can_train,
    )
    return (
        add_row_features(flagged_df, HISTORY_SERIES, lag_features(), in_memory=True)
        .withColumns(calendar_columns(col(TIME)))
        .select("row_id", STATION, STATION_NAME, TIME, *FEATURES, LABEL, "can_train")
        .dropna(subset=list(FEATURES))
    )


def build_model_matrix(scorable_df: DataFrame) -> DataFrame:
    """Filter the output of ``build_scorable_rows`` to the rows usable for training."""
    return scorable_df.where("can_train").drop("can_train")


@dataclass(frozen=True)
class SplitSettings:
    """The fraction of rows used for training, and the gap in hours before the test period.

    A forward label looks 24 hours ahead, so a gap of that length prevents test values leaking into training labels.
    """

    train_share: float = 0.8
    gap_hours: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.train_share < 1 or self.gap_hours < 0:
            raise ValueError(
                "train_share must lie strictly between 0 and 1, and gap_hours must not be negative."
            )


def split_by_time(
    matrix_df: DataFrame,
    ids: Sequence[str] = ("row_id",),
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Add a ``split`` column: ``train`` for exactly the earliest ``train_share`` of rows, ``test`` for the rest.

    Timestamp ties are broken by station and ``ids``. Rows that fall in the gap are marked ``gap``
    instead of ``train``. The input is materialised so that it is computed only once.
    """
    time_series = SeriesSpec([], [TIME, STATION], ids)
    flagged_df = flag_leading_fraction(
        materialize_columns(matrix_df), time_series, settings.train_share, "is_early"
    )
    split = when(~col("is_early"), "test")
    if settings.gap_hours:
        test_start = materialize_as_literal(
            flagged_df.where(~col("is_early")).agg(F.min(TIME))
        ).scalar()
        split = split.when(
            timestamp_add("HOUR", lit(settings.gap_hours), TIME) >= test_start, "gap"
        )
    return flagged_df.withColumn(SPLIT, split.otherwise("train")).drop("is_early")


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the given split, such as ``train`` or ``test``."""
    return df.where(col(SPLIT) == split_name)


def add_training_weights(df: DataFrame) -> DataFrame:
    """Add a class-balancing ``weight`` column for the ``train`` split; it is null for all other rows."""
    weight = _balanced_weight(_class_sizes(filter_split(df, "train")))
    return df.withColumn(WEIGHT, when(col(SPLIT) == "train", weight))


def feature_vector(input_exprs: Sequence[str] = FEATURES) -> Column:
    """Assemble columns or SQL expressions into an MLlib ``features`` vector."""
    return array_to_vector(_as_doubles(input_exprs)).alias("features")


class TrainingSet:
    """Labelled feature rows with class-balancing weights, reusable across fits.

    If ``parts`` is given, its union must be exactly these rows. Overlapping training sets can share parts.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        ids: Sequence[str] = ("row_id",),
        parts: Sequence[PackedRows] = (),
    ) -> None:
        self.class_sizes = _class_sizes(labelled_df)
        self.size = sum(self.class_sizes.values())
        self.rows = labelled_df.withColumn(WEIGHT, _balanced_weight(self.class_sizes))
        self._ids = ids
        self._parts = parts
        self._vectors: DataFrame | None = None
        self._binned: dict[int, BinnedRows] = {}
        self._sample: pa.Table | None = None
        self._lock = threading.Lock()
        self._input_lock = threading.Lock()

    @property
    def has_both_classes(self) -> bool:
        """Whether the training set contains both positive and negative labels."""
        return len(self.class_sizes) == 2

    def vectors(self) -> DataFrame:
        """Return ``features``, label and weight, checkpointed after partitioning and sorting by the ID columns.

        Trees sample rows by position. With a deterministic layout, a seed gives the same model regardless
        of the input partitioning or the cluster, and a retried task samples the same rows.
        """
        with self._lock:
            if self._vectors is None:
                min_partitions = min(
                    MANY_PARTITIONS, self.size // SMALL_PARTITION_ROWS + 1
                )
                num_partitions = max(
                    min_partitions, math.ceil(self.size / FULL_PARTITION_ROWS)
                )
                partitioned_df = self.rows.repartition(
                    num_partitions, *self._ids
                ).sortWithinPartitions(*self._ids)
                self._vectors = materialize(
                    partitioned_df.select(feature_vector(), LABEL, WEIGHT)
                )
            return self._vectors

    def expect_many_passes(self) -> None:
        """Make ``map_rows`` pack the rows into Arrow batches once, instead of converting them on every call."""
        with self._input_lock:
            self._parts = self._parts or [PackedRows(self.rows, self._ids)]

    def map_rows(self, batch_fn: BatchFunction, schema: str) -> DataFrame:
        """Apply ``batch_fn`` to the ``keyed`` rows as Arrow batches."""
        if self._parts:
            return map_packed(self._parts, batch_fn, schema)
        return keyed(self.rows, self._ids).mapInArrow(batch_fn, schema)

    def sample(self) -> pa.Table:
        """Return the bounded sample used to choose candidate split thresholds and warm-start the regression."""
        with self._input_lock:
            if self._sample is None:
                self._sample = sample_by_id_hash(self.rows, self._ids, self.size)
            return self._sample

    def binned(self, max_bins: int) -> BinnedRows:
        """Return the rows with each feature discretised into at most ``max_bins`` bins."""
        with self._lock:
            if max_bins not in self._binned:
                self._binned[max_bins] = BinnedRows(
                    self.map_rows, self.class_sizes, max_bins, self.sample()
                )
            return self._binned[max_bins]


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature; a constant feature has scale 1."""

    means: Mapping[str, float]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Scaling | None:
        """Compute each feature's mean and scale, or return None if the input is empty.

        MLlib's scaler is not used because it computes the sample standard deviation (dividing by n - 1).
        """
        scale = when(F.min(VALUE) < F.max(VALUE), stddev_pop(VALUE)).otherwise(1.0)
        values_df = df.select(posexplode(_as_doubles(features)).alias("feature", VALUE))
        stats = sorted(values_df.groupBy("feature").agg(avg(VALUE), scale).collect())
        if not stats:
            return None
        _, means, scales = zip(*stats)
        return cls(dict(zip(features, means)), dict(zip(features, scales)))

    @property
    def z_scores(self) -> dict[str, str]:
        """A SQL expression for the z-score of each feature."""
        return {
            name: f"({name} - ({mean!r}D)) / {self.scales[name]!r}D"
            for name, mean in self.means.items()
        }


def standardize(
    df: DataFrame, passthrough_cols: Sequence[str] = ("row_id", SPLIT)
) -> DataFrame:
    """Return z-scores for all rows using training set statistics. The result is empty if there are no training rows."""
    scaling = Scaling.fit(filter_split(df, "train"))
    if scaling is None:
        df, scaling = df.limit(0), Scaling(
            dict.fromkeys(FEATURES, 0.0), dict.fromkeys(FEATURES, 1.0)
        )
    return df.selectExpr(
        *passthrough_cols,
        *(f"{z_score} AS z_{name}" for name, z_score in scaling.z_scores.items()),
    )


def _as_doubles(input_exprs: Sequence[str]) -> Column:
    return expr(f"cast(array({', '.join(input_exprs)}) AS array<double>)")


def _class_sizes(df: DataFrame) -> dict[int, int]:
    sizes = df.agg(*(count_if(col(LABEL) == label) for label in (0, 1))).first()
    return {label: size for label, size in enumerate(sizes) if size}


def _balanced_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return row weights that give each class the same total weight and sum to the row count."""
    weight_per_class = sum(class_sizes.values()) / max(1, len(class_sizes))
    weights = (
        when(col(LABEL) == label, weight_per_class / size)
        for label, size in class_sizes.items()
    )
    return coalesce(*weights, lit(None).cast("double"))

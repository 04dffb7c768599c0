"""Streaming evaluation metrics for forecasts with known outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from motecast.domain import MODEL, TIME
from motecast.functions.calendar import month_start
from motecast.operators.metrics import CONFUSION_CELLS, add_scores, binary_scores
from motecast.sources.store import Commit, Store
from motecast.streaming.runner import start


def track_forecast_metrics(
    forecasts: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_metrics`` with confusion matrix counts and the F1 score per model and month."""
    keys = [MODEL, "month_start"]

    def merge_metrics(batch_df: DataFrame, commit: Commit) -> None:
        counts_df = binary_scores(batch_df, keys).select(*keys, *CONFUSION_CELLS)
        if "monthly_metrics" in store.tables:
            counts_df = counts_df.unionByName(
                store.read("monthly_metrics").drop("f1_score")
            )
        totals_df = counts_df.groupBy(*keys).agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
        )
        commit.replace(
            "monthly_metrics",
            add_scores(totals_df).select(*keys, *CONFUSION_CELLS, "f1_score"),
        )

    month = month_start(col(TIME)).alias("month_start")
    return start(
        forecasts.select(MODEL, month, "y_true", "y_pred").dropna(),
        store,
        merge_metrics,
        every,
    )

"""Binary classification metrics computed from ``y_true`` and ``y_pred``. Class 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from motecast.functions.numbers import ratio_or_zero
from motecast.operators.reshape import explode_records, alias_columns

# The (y_true, y_pred) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
SCORES = ("precision", "recall", "f1_score")


def binary_scores(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``nb_obs``, ``positives``, the ``CONFUSION_CELLS`` counts and the ``SCORES`` for each group.

    Rows with a class other than 0 or 1 are ignored.
    """
    y_true, y_pred = col("y_true"), col("y_pred")
    cell_counts = {
        name: count_if((y_true == t) & (y_pred == p))
        for name, (t, p) in CONFUSION_CELLS.items()
    }
    return add_scores(
        predictions_df.where(y_true.isin(0, 1) & y_pred.isin(0, 1))
        .groupBy(*by)
        .agg(
            count("*").alias("nb_obs"),
            count_if(y_true == 1).alias("positives"),
            *alias_columns(cell_counts)
        )
    )


def add_scores(counts_df: DataFrame) -> DataFrame:
    """Add the ``SCORES`` columns computed from the ``CONFUSION_CELLS`` counts. Undefined scores are 0."""
    return counts_df.withColumns(_class_scores(col("tp"), col("fp"), col("fn")))


def filter_groups_with_both_classes(scores_df: DataFrame) -> DataFrame:
    """Filter ``binary_scores`` output to the groups in which both classes were observed."""
    return scores_df.where((col("positives") > 0) & (col("positives") < col("nb_obs")))


def confusion_matrix(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot ``binary_scores`` output to four confusion matrix rows per group, including zero counts."""
    cells = (
        {"y_true": lit(y_true), "y_pred": lit(y_pred), "n_rows": col(name)}
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    )
    return scores_df.select(*by, explode_records(cells))


def classification_report(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand ``binary_scores`` output to five rows per group: each class, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn, total = map(col, (*CONFUSION_CELLS, "nb_obs"))
    negative_scores = {**_class_scores(tn, fn, fp), "support": tn + fp}
    positive_scores = {**_class_scores(tp, fp, fn), "support": tp + fn}

    def average_scores(
        negative_weight: Column, positive_weight: Column
    ) -> dict[str, Column]:
        weighted_sums = {
            s: negative_scores[s] * negative_weight
            + positive_scores[s] * positive_weight
            for s in SCORES
        }
        return {
            **{
                s: weighted_sums[s] / (negative_weight + positive_weight)
                for s in SCORES
            },
            "support": total,
        }

    null_score = lit(None).cast("double")
    accuracy = {
        "precision": null_score,
        "recall": null_score,
        "f1_score": (tp + tn) / total,
        "support": total,
    }
    report_rows = {
        "class_0": negative_scores,
        "class_1": positive_scores,
        "accuracy": accuracy,
        "macro_avg": average_scores(lit(1), lit(1)),
        "weighted_avg": average_scores(
            negative_scores["support"], positive_scores["support"]
        ),
    }
    return scores_df.select(
        *by,
        explode_records({"line": lit(name), **row} for name, row in report_rows.items())
    )


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }

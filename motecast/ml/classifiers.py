"""Training and scoring of class-weighted classifiers."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from motecast.domain import FEATURES, LABEL, STATION_NAME
from motecast.ml.ensembles import Ensemble
from motecast.ml.logistic import MAX_ITERATIONS, FittedRegression, fit_by_newton
from motecast.ml.preparation import SPLIT, WEIGHT, Scaling, TrainingSet, feature_vector
from motecast.scratch import create_local_table


class Forecaster(NamedTuple):
    """A fitted classifier and the columns or SQL expressions that make up its feature vector."""

    classifier: ProbabilisticClassificationModel | Ensemble | FittedRegression
    inputs: Sequence[str] = FEATURES


Fit = Callable[[TrainingSet], Forecaster]

SEED = 42
MIN_LEAF_ROWS = 50
TREE_BINS, FOREST_BINS = 128, 32
FEATURES_PER_SPLIT = int(len(FEATURES) ** 0.5)

# Up to this many rows, MLlib trains trees and forests from its cache; larger datasets use ``BinnedRows``.
# Both apply the same rules, but they draw different random samples from the same seed.
# Above this threshold, logistic regression uses ``fit_by_newton``, which converges to the same minimum.
MAX_CACHED_ROWS = 250_000


def fit_tree(
    training: TrainingSet, max_depth: int = 3, min_leaf_rows: int = MIN_LEAF_ROWS
) -> Forecaster:
    """Fit a shallow, interpretable decision tree using Gini impurity."""
    if training.size > MAX_CACHED_ROWS:
        return Forecaster(
            training.binned(TREE_BINS).grow_tree(max_depth, min_leaf_rows)
        )
    tree = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        maxBins=TREE_BINS,
        seed=SEED,
    )
    return _fit_trees(tree, training)


def fit_forest(
    training: TrainingSet,
    trees: int = 100,
    max_depth: int = 5,
    min_leaf_rows: int = MIN_LEAF_ROWS,
) -> Forecaster:
    """Fit a random forest on bootstrap samples, considering ``floor(sqrt(len(FEATURES)))`` features per split."""
    if training.size > MAX_CACHED_ROWS:
        binned = training.binned(FOREST_BINS)
        return Forecaster(
            binned.grow_forest(
                trees, max_depth, min_leaf_rows, FEATURES_PER_SPLIT, SEED
            )
        )
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        maxBins=FOREST_BINS,
        featureSubsetStrategy=str(FEATURES_PER_SPLIT),
        seed=SEED,
    )
    return _fit_trees(forest, training)


def fit_boosted_trees(
    training: TrainingSet,
    iterations: int = 12,
    max_depth: int = 3,
    learning_rate: float = 0.2,
) -> Forecaster:
    """Fit gradient-boosted trees. Each level of each tree requires one pass over the data."""
    gbt = GBTClassifier(
        maxIter=iterations,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=MIN_LEAF_ROWS,
        seed=SEED,
    )
    return _fit_trees(gbt, training)


def fit_logistic(training: TrainingSet, scaling: Scaling | None = None) -> Forecaster:
    """Fit a logistic regression on z-scores, minimizing weighted loss plus the L2 penalty ``|coefficients|^2 / 2``.

    MLlib averages the loss over the total weight, so the penalty is divided by it too.
    """
    scaling = scaling or Scaling.fit(training.rows)
    z_scores = list(scaling.z_scores.values())
    if training.size > MAX_CACHED_ROWS:
        return Forecaster(fit_by_newton(training, scaling), z_scores)
    regression = LogisticRegression(
        labelCol=LABEL,
        weightCol=WEIGHT,
        regParam=1 / training.size,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    )
    return Forecaster(
        regression.fit(training.rows.select(feature_vector(z_scores), LABEL, WEIGHT)),
        z_scores,
    )


def fit_if_possible(fit: Fit, training: TrainingSet) -> Forecaster | None:
    """Fit a model, or return None if either class is missing from the training data."""
    return fit(training) if training.has_both_classes else None


def add_score(rows: DataFrame, model: Forecaster | None) -> DataFrame:
    """Add ``score``, the predicted exceedance probability. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return rows.limit(0).withColumn("score", lit(None).cast("double"))
    if isinstance(model.classifier, (Ensemble, FittedRegression)):
        return rows.withColumn("score", model.classifier.score())
    classifier = model.classifier.copy().setRawPredictionCol("").setPredictionCol("")
    scored = classifier.transform(rows.select("*", feature_vector(model.inputs)))
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("score")
    )


def forecast(
    rows: DataFrame,
    model: Forecaster | None,
    keep: Sequence[str] = ("row_id", SPLIT, STATION_NAME),
) -> DataFrame:
    """Return the ``keep`` columns, the label as ``y_true``, the ``score`` and the predicted class ``y_pred``."""
    y_pred = (col("score") > 0.5).cast("int")
    return add_score(rows, model).select(
        *keep, col(LABEL).alias("y_true"), "score", y_pred.alias("y_pred")
    )


def logistic_coefficients(training: TrainingSet) -> DataFrame:
    """Fit a logistic regression and return its intercept and each feature's coefficient, training mean and scale."""
    terms = []
    if training.has_both_classes:
        scaling = Scaling.fit(training.rows)
        regression = fit_logistic(training, scaling).classifier
        coefficients = zip(FEATURES, map(float, regression.coefficients))
        terms = [
            (name, value, scaling.means[name], scaling.scales[name])
            for name, value in coefficients
        ]
        terms.append(("intercept", regression.intercept, None, None))
    schema = "term string, coefficient double, train_mean double, train_scale double"
    return create_local_table(training.rows.sparkSession, terms, schema)


def _fit_trees(
    classifier: ProbabilisticClassifier, training: TrainingSet
) -> Forecaster:
    return Forecaster(
        classifier.setLabelCol(LABEL).setWeightCol(WEIGHT).fit(training.vectors())
    )

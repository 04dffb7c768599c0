"""Distributed logistic regression using Newton's method.

MLlib caches the rows as dense blocks and scans them once per quasi-Newton step. With so few features,
the full Hessian costs little more than the gradient, and a few exact Newton steps converge to the
same minimum. Each step is one Spark job that aggregates over all rows, batch by batch.
"""

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from motecast.domain import FEATURES, LABEL
from motecast.ml.preparation import Scaling, TrainingSet

MAX_ITERATIONS = 1000

# Convergence tolerance on the step size. The error after a step is roughly the square of its size.
_LAST_STEP = 1e-5
# L2 penalty matrix. The intercept is the last parameter and is not penalised.
_PENALTY = np.diag([1.0] * len(FEATURES) + [0.0])


class FittedRegression(NamedTuple):
    """A fitted logistic regression, with one coefficient per SQL expression in ``inputs``."""

    inputs: Sequence[str]
    coefficients: Sequence[float]
    intercept: float

    def score(self) -> Column:
        """Return the probability of class 1."""
        terms = (
            F.expr(expr) * coefficient
            for expr, coefficient in zip(self.inputs, self.coefficients)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


class _Loss(NamedTuple):
    """The class-weighted logistic loss on standardised features."""

    means: np.ndarray
    scales: np.ndarray
    class_weights: np.ndarray

    def over(self, batch: pa.RecordBatch | pa.Table, params: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian of a batch at ``params``, as one flat array."""
        design = np.ones((len(params), batch.num_rows))
        for z_scores, name, mean, scale in zip(
            design, FEATURES, self.means, self.scales
        ):
            z_scores[:] = (batch[name].to_numpy() - mean) / scale
        labels = batch[LABEL].to_numpy().astype(np.intp)
        weights = self.class_weights.take(labels)
        signs = 1 - 2 * labels
        neg_margins = signs * (params @ design)
        losses = np.logaddexp(0, neg_margins)
        gradient = design @ (weights * signs * np.exp(neg_margins - losses))
        design *= np.sqrt(weights * np.exp(neg_margins - 2 * losses))
        return np.concatenate(
            [[weights @ losses], gradient, (design @ design.T).ravel()]
        )

    def over_all(self, training: TrainingSet, params: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian summed over all training rows, as one flat array."""

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (self.over(batch, params) for batch in batches),
                np.zeros(1 + len(params) + len(params) ** 2),
            )
            yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

        partial_sums_df = training.map_rows(sum_partition, "cell long, part double")
        return np.array(
            [
                total
                for _, total in sorted(
                    partial_sums_df.groupBy("cell").sum("part").collect()
                )
            ]
        )


def fit_by_newton(training: TrainingSet, scaling: Scaling) -> FittedRegression:
    """Minimise the weighted loss over all training rows plus the L2 penalty ``|coefficients|^2 / 2``.

    The solution on ``TrainingSet.sample`` is used only as a warm start, which saves about half the passes.
    """

    def build_loss(class_sizes: Sequence[int]) -> _Loss:
        means, scales = (
            np.array([stats[name] for name in FEATURES])
            for stats in (scaling.means, scaling.scales)
        )
        return _Loss(means, scales, training.size / 2 / np.array(class_sizes))

    training.expect_many_passes()
    sample = training.sample()
    initial_params = np.zeros(len(_PENALTY))
    if (sample_counts := np.bincount(sample[LABEL].to_numpy(), minlength=2)).all():
        initial_params = _minimise(
            functools.partial(build_loss(sample_counts).over, sample),
            initial_params,
            training.size,
        )
    loss = build_loss([training.class_sizes[label] for label in (0, 1)])
    *coefficients, intercept = _minimise(
        functools.partial(loss.over_all, training), initial_params, training.size
    )
    return FittedRegression(
        [scaling.z_scores[name] for name in FEATURES],
        list(map(float, coefficients)),
        float(intercept),
    )


def _minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    total_weight: float,
) -> np.ndarray:
    """Run Newton's method, halving any step that increases the objective.

    Restart from the zero vector if ``initial_params`` has a higher objective than it does.
    """
    best_params = np.zeros_like(initial_params)
    best_objective = total_weight * np.log(2)
    params = initial_params
    step = None
    for _ in range(MAX_ITERATIONS):
        [loss], gradient, hessian = np.split(loss_fn(params), [1, 1 + len(params)])
        if np.isnan(loss):
            raise ValueError("The features of a regression must be finite.")
        objective = loss + params @ _PENALTY @ params / 2
        if objective <= best_objective * (1 + 1e-9):
            best_params, best_objective = params, objective
            step = np.linalg.lstsq(
                hessian.reshape(_PENALTY.shape) + _PENALTY,
                gradient + _PENALTY @ params,
                rcond=None,
            )[0]
        elif step is None:
            params = best_params
            continue
        else:
            step = step / 2
        params = best_params - step
        if np.abs(step).max() < _LAST_STEP:
            return params
    return best_params

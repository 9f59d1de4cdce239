"""Ordinary least squares regression on a small number of terms, in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``r2`` is None if there were no rows, the target was constant or a sum overflowed."""

    rows: int
    intercept: float
    coefficients: list[float]
    r2: float | None

    def sql(self, terms: Sequence[str]) -> str:
        """Return the model's prediction as a SQL expression over the given terms."""
        products = (
            f"{weight!r}D * ({term})"
            for weight, term in zip(self.coefficients, terms, strict=True)
        )
        return f"({self.intercept!r}D + {' + '.join(products)})"


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on an intercept and ``terms``, which are non-null SQL expressions.

    Spark aggregates the moment matrix, and only that small system is solved on the driver. Constant or collinear terms
    get the minimum-norm solution, where Spark ML would fall back to an iterative, approximate solver. Terms should
    be roughly centred: one that varies by less than a millionth of its magnitude is treated as constant.
    """
    exprs = [*terms, target]
    upper_indices = np.triu_indices(len(exprs))
    count, means, product_sums = (
        df.selectExpr(*(f"double({expr}) AS v{i}" for i, expr in enumerate(exprs)))
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg(v{i})' for i in range(len(exprs)))})",
            f"array({', '.join(f'sum(v{i} * v{j})' for i, j in zip(*upper_indices, strict=True))})",
        )
        .first()
    )
    if count == 0 or not np.isfinite(product_sums).all():
        return LinearFit(count, 0.0, [0.0] * len(terms), None)

    moments = np.zeros((len(exprs), len(exprs)))
    moments[upper_indices] = moments.T[upper_indices] = np.array(product_sums) / count
    covariance = moments - np.outer(means, means)
    has_variance = np.diag(covariance) > 1e-12 * np.diag(moments)
    scale = np.sqrt(np.where(has_variance, np.diag(covariance), np.inf))[:-1]
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    target_covariance = covariance[:-1, -1]
    weights = (
        np.linalg.pinv(correlation, rcond=1e-10) @ (target_covariance / scale) / scale
    )
    r2 = (
        float(weights @ target_covariance / covariance[-1, -1])
        if has_variance[-1]
        else None
    )
    return LinearFit(
        count, float(means[-1] - weights @ means[:-1]), weights.tolist(), r2
    )

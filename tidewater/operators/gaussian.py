"""Normal distributions fitted to columns, and the density of each row under them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Gaussian:
    columns: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray  # divisor n - 1

    def log_density(self) -> Column:
        """Natural logarithm of the density at each row; null where a column is null or the covariance has no inverse."""
        sign, log_determinant = np.linalg.slogdet(self.covariance)
        if not sign > 0:
            return F.lit(None).cast("double")
        inverse = np.linalg.inv(self.covariance)
        off = [F.col(c) - float(m) for c, m in zip(self.columns, self.mean)]
        distance = sum(float(inverse[i, j] * (1 if i == j else 2)) * off[i] * off[j] for i in range(len(off)) for j in range(i, len(off)))
        return -0.5 * (distance + float(log_determinant + len(off) * math.log(2 * math.pi)))


def fit_gaussian(df: DataFrame, columns: Sequence[str]) -> Gaussian:
    """Mean and covariance of the rows without a null in these columns, in one pass; only these figures reach the driver."""
    n, pairs = len(columns), [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    row = df.dropna(subset=list(columns)).agg(*[F.avg(c) for c in columns], *[F.covar_samp(columns[i], columns[j]) for i, j in pairs]).first()
    figures = [math.nan if x is None else x for x in row]
    covariance = np.empty((n, n))
    for (i, j), value in zip(pairs, figures[n:]):
        covariance[i, j] = covariance[j, i] = value
    return Gaussian(list(columns), np.array(figures[:n]), covariance)

"""How large the portfolio's loss can get when defaults cluster.

Applicants default together when a shared factor turns bad.  Given the factor, defaults are independent and
the loss of a large portfolio is close to a normal distribution, corrected for its skewness; the
distribution of the loss is the average of these over the factor.  All that needs of the portfolio are sums of exposures,
their squares and cubes for each default probability, and there are at most 10,001 of these.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import erfc, sqrt
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.joins import join_dimension
from riskloom.functions.numeric import rnd
from riskloom.operators.profile import DEFAULT_LGD

CORRELATION = 0.15
CONFIDENCES = (0.5, 0.9, 0.95, 0.99, 0.999)
# Points of the shared factor at which the loss is worked out, and the range they cover.
FACTOR_POINTS = 4001
FACTOR_RANGE = 8.0

_normal = np.vectorize(lambda x: 0.5 * erfc(-x / sqrt(2)), otypes=[float])


def loss_quantiles(pd: np.ndarray, sums: np.ndarray, confidences: Sequence[float], correlation: float) -> list[float]:
    """Losses not exceeded with the given probabilities.

    ``sums`` holds, for each default probability in ``pd``, the sums of the losses given default and of their squares and cubes.
    """
    factor = np.linspace(-FACTOR_RANGE, FACTOR_RANGE, FACTOR_POINTS)
    weight = np.exp(-factor ** 2 / 2)
    weight /= weight.sum()
    limit = np.array([NormalDist().inv_cdf(p) if 0 < p < 1 else np.copysign(np.inf, p - 0.5) for p in pd])
    mean, variance, third = np.zeros((3, FACTOR_POINTS))
    for q, (one, two, three) in zip(limit, sums, strict=True):
        p = _normal((q - sqrt(correlation) * factor) / sqrt(1 - correlation))
        mean += p * one
        variance += p * (1 - p) * two
        third += p * (1 - p) * (1 - 2 * p) * three
    spread = np.sqrt(np.maximum(variance, 1e-300))
    skew = np.where(variance > 0, third / spread ** 3, 0)
    total = float(sums[:, 0].sum())

    def probability(loss: float) -> float:
        """How likely the loss is at most ``loss``."""
        x = np.clip((loss - mean) / spread, -40, 40)
        below = _normal(x) - skew / 6 * (x ** 2 - 1) * np.exp(-x ** 2 / 2) / sqrt(2 * np.pi)
        return float(weight @ np.clip(below, 0, 1))

    found = []
    for confidence in sorted(confidences):
        low, high = found[-1] if found else 0.0, total
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if probability(middle) >= confidence else (middle, high)
        found.append(high)
    return [found[sorted(confidences).index(c)] for c in confidences]


def portfolio_loss_distribution(applications: DataFrame, correlation: float = CORRELATION, lgd: float = DEFAULT_LGD,
                                confidences: Sequence[float] = CONFIDENCES) -> DataFrame:
    """The portfolio loss at each confidence, beside the expected loss.

    An applicant's default probability is the default rate of its income segment (a NULL segment is one too),
    its exposure the loan in whole units.  Without applicants both losses are 0.
    """
    rates = applications.groupBy("name_income_type").agg(rnd(F.avg("target"), 4).alias("pd"))
    rated = join_dimension(applications.select("name_income_type", rnd("amt_credit", 0).alias("ead")), rates, ["name_income_type"])
    loss = F.col("ead") * lgd
    rows = rated.groupBy("pd").agg(*[F.sum(loss ** k).alias(f"sum{k}") for k in (1, 2, 3)]).orderBy("pd").toPandas()
    pd, sums = rows["pd"].to_numpy(dtype=float), rows[["sum1", "sum2", "sum3"]].to_numpy(dtype=float)
    quantiles = loss_quantiles(pd, sums, confidences, correlation) if len(pd) else [0.0] * len(confidences)
    expected = float(pd @ sums[:, 0]) if len(pd) else 0.0
    return applications.sparkSession.createDataFrame([(float(c), q, expected) for c, q in zip(confidences, quantiles, strict=True)],
                                                     "confidence double, portfolio_loss double, expected_loss double")

"""Banding rules: age groups, age bands and risk tiers as ordered ``when`` chains.

A NULL input fails every test of a chain and lands in its ``otherwise``
branch, as a SQL ``CASE`` does.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import col_of

# Profile age groups: edges 30, 45 and 60 years.
PROFILE_AGE_EDGES = (30, 45, 60)
# Dashboard age bands: edges 25, 35, 45 and 55 years.
DASHBOARD_AGE_EDGES = (25, 35, 45, 55)


def band_labels(edges: Sequence[int]) -> list[str]:
    """Labels for integer edges: ``Under e0``, ``e0-(e1-1)``, ..., ``eN+``."""
    labels = [f"Under {edges[0]}"]
    labels += [f"{lo}-{hi - 1}" for lo, hi in zip(edges[:-1], edges[1:])]
    labels.append(f"{edges[-1]}+")
    return labels


def band(value: Column | str, edges: Sequence[int]) -> Column:
    """Label ``value`` by the first edge it lies under; NULL falls into the top band."""
    v = col_of(value)
    labels = band_labels(edges)
    chain = F.when(v < F.lit(edges[0]), labels[0])
    for edge, label in zip(edges[1:], labels[1:-1]):
        chain = chain.when(v < F.lit(edge), label)
    return chain.otherwise(labels[-1])


def age_group(age_years: Column | str, edges: Sequence[int] = PROFILE_AGE_EDGES) -> Column:
    """Profile age group: ``Under 30``, ``30-44``, ``45-59``, ``60+``."""
    return band(age_years, edges)


@dataclass(frozen=True)
class TierRules:
    """Thresholds of the risk tiers; every test is a strict ``>``.

    High Risk when any ``high`` threshold is exceeded, else Medium Risk when
    any ``medium`` one is, else Low Risk.
    """

    high_overdue_days: float = 30
    high_dti: float = 5
    high_refusals: int = 2
    high_late: int = 5
    medium_overdue_days: float = 5
    medium_dti: float = 3
    medium_refusals: int = 0
    medium_late: int = 2


def risk_tier(overdue: Column | str, dti: Column | str, refusals: Column | str,
              late: Column | str, rules: TierRules = TierRules()) -> Column:
    """Ordered tier test over rounded overdue days, rounded DTI, refusals and late payments."""
    o, d, r, lt = (col_of(c) for c in (overdue, dti, refusals, late))
    high = ((o > rules.high_overdue_days) | (d > rules.high_dti)
            | (r > rules.high_refusals) | (lt > rules.high_late))
    medium = ((o > rules.medium_overdue_days) | (d > rules.medium_dti)
              | (r > rules.medium_refusals) | (lt > rules.medium_late))
    # A NULL operand makes an OR NULL unless another operand is true; NULL counts as no match.
    return (F.when(F.coalesce(high, F.lit(False)), "High Risk")
            .when(F.coalesce(medium, F.lit(False)), "Medium Risk")
            .otherwise("Low Risk"))


RISK_TIERS = ("High Risk", "Medium Risk", "Low Risk")

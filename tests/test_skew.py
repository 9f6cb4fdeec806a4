"""Skewed inputs: one value or key holding a third of the rows, and the salted join path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from riskloom.functions.joins import join_dimension
from riskloom.operators import ranking


@pytest.fixture(scope="module")
def skewed_profile(spark):
    rows = []
    for i in range(3000):
        seg = "Working" if i % 3 else ("Pensioner" if i % 2 else None)
        amount = 250000.0 if i % 3 == 1 else (None if i % 97 == 0 else float((i * 7919) % 5000) * 10.5)
        rows.append((i, seg, amount))
    return spark.createDataFrame(rows, "customer_id bigint, income_type string, loan_amount double")


def _brute_ranks(rows):
    out = {}
    for cid, seg, amt in rows:
        peers = [a for _, s, a in rows if s == seg]
        n = len(peers)
        valued = [a for a in peers if a is not None]
        if amt is None:
            desc_rank, before = len(valued) + 1, len(valued)
        else:
            desc_rank = 1 + sum(1 for a in valued if a > amt)
            before = sum(1 for a in valued if a < amt)
        out[cid] = (desc_rank, 0.0 if n == 1 else before / (n - 1))
    return out


def test_ranks_with_a_hot_value_match_brute_force(spark, skewed_profile):
    rows = [tuple(r) for r in skewed_profile.collect()]
    expected = _brute_ranks(rows)
    ranks = {r.customer_id: r.loan_rank for r in ranking.rank_in_segment(skewed_profile).collect()}
    pranks = {r.customer_id: r.percent_rank for r in ranking.percent_rank_in_segment(skewed_profile).collect()}
    for cid, (rank, prank) in expected.items():
        assert ranks[cid] == rank
        assert abs(pranks[cid] - prank) < 1e-12
    approx = {r.customer_id: r.approx_percent_rank
              for r in ranking.approx_percent_rank_in_segment(skewed_profile).collect()}
    assert max(abs(approx[c] - expected[c][1]) for c in expected) <= 0.01


def test_salted_join_equals_broadcast_join(spark, skewed_profile):
    dim = spark.createDataFrame([("Working", 0.1), ("Pensioner", 0.2), (None, 0.3)], "income_type string, pd double")
    broadcast = join_dimension(skewed_profile, dim, ["income_type"])
    salted = join_dimension(skewed_profile, dim, ["income_type"], max_rows=0, salts=7,
                            salt_by=F.col("customer_id"))
    assert rows_of(broadcast) == rows_of(salted)
    assert salted.where(F.col("pd").isNull()).count() == 0
    assert salted.count() == skewed_profile.count()

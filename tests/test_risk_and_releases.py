"""Default model, arrears, loss distribution, CSV loads, releases and compaction on small hand-made or simulated rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import make_tables
from conftest import duck, rows_of, sql_rows
from riskloom.operators import arrears, default_model, drivers, features, high_risk, loss_distribution, release, scoring
from riskloom.plans import dashboard, folder_jobs as jobs, incremental
from riskloom.plans.records import Records
from riskloom.sources import staging
from riskloom.sources.tables import LendingTables, read_lending_tables
from riskloom.streaming.compaction import PaymentStore
from riskloom.streaming.jobs import open_stream, run_to_end


def test_csv_texts_arrive_unchanged_and_marks_become_null(spark, tmp_path):
    # Made-up extract with padding, quotes, line breaks and every mark for a missing value.
    texts = ["  padded  ", 'say "hi", twice', "two\nlines", "return\rinside", " NA ", "nano", "Null"]
    marks = list(staging.NULL_TOKENS)
    lines = ["SK_ID_CURR,NAME_CONTRACT_TYPE,AMT_CREDIT,Note"]
    lines += [f'{i}.0,"{t.replace(chr(34), chr(34) * 2)}",{i}.5,' for i, t in enumerate(texts + marks)]
    (tmp_path / "apps.csv").write_text("\n".join(lines) + "\n", newline="")
    staged = staging.stage_extract(spark, str(tmp_path / "apps.csv"), "loan_applications", str(tmp_path / "out"))
    rows = {r.sk_id_curr: r for r in staged.collect()}
    assert [rows[i].name_contract_type for i in range(len(rows))] == texts + [None] * len(marks)
    assert len(marks) == 19 and rows[3].amt_credit == 3.5 and dict(staged.dtypes)["note"] == "string"


def test_broken_csv_row_stops_the_load(spark, tmp_path):
    (tmp_path / "apps.csv").write_text("SK_ID_CURR,AMT_CREDIT\n1,2.0\n2,3.0,4.0\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        staging.stage_extract(spark, str(tmp_path / "apps.csv"), "loan_applications", str(tmp_path / "out"))


def test_column_report_of_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", 0.0), (1, "é\U0001F600", -0.0), (None, None, None)], "k long, t string, d double")
    rows = {r.column_name: tuple(r)[3:] for r in staging.column_report({"x": table}).collect()}
    assert rows == {"k": (3, 1, 1, 2.0), "t": (3, 1, 2, 3.0), "d": (3, 1, 1, 0.0)}
    assert [tuple(r)[3:] for r in staging.column_report({"x": table.limit(0)}).collect()] == [(0, 0, 0, None)] * 3


def test_column_report_counts_numbers_without_writing_them_as_text(spark):
    table = spark.createDataFrame([(2**53, 1.5, 3, True), (2**53 + 1, float("nan"), 3, None), (2**53 + 1, float("nan"), None, False), (None, 1.5, 4, True)],
                                  "k long, d double, i int, b boolean")
    rows = {r.column_name: tuple(r)[2:] for r in staging.column_report({"x": table}).collect()}
    assert math.isnan(rows.pop("d")[-1])
    assert rows == {"k": ("bigint", 4, 1, 2, 3.0 * 2**53), "i": ("int", 4, 1, 2, 10.0), "b": ("boolean", 4, 1, 2, 2.0)}
    plan = staging.column_report({"x": table.select("k", "d")})._jdf.queryExecution().optimizedPlan().toString()
    assert "as string)" not in plan


def test_shortfall_nets_parts_within_an_installment(spark):
    pay = {"sk_id_curr": 1, "sk_id_prev": 10, "days_instalment": -50.0, "amt_instalment": 100.0}
    t = make_tables(spark, [], pay=[
        {**pay, "amt_payment": 60.0}, {**pay, "amt_payment": 30.0}, {**pay, "amt_payment": 30.0},  # the copy counts once: 10 short
        {**pay, "num_instalment_number": 2, "amt_payment": 150.0},  # too much, covers nothing else
        {**pay, "num_instalment_number": 3, "amt_payment": None, "days_instalment": None},
        {"sk_id_curr": 2, "sk_id_prev": 11, "amt_instalment": None, "amt_payment": 5.0}])
    assert sorted(tuple(r) for r in arrears.payment_shortfall(t.payments).collect()) == [(1, 3, 2, 300.0, 240.0, 110.0), (2, 1, 0, 0.0, 5.0, 0.0)]


def test_roll_rates_equal_brute_force_on_random_credits(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for credit in range(60):
        for n in range(rng.randint(1, 12)):
            due = rng.choice([None, -1800.0, -30.0, float(-rng.randint(-40, 1900)), float(-30 * rng.randint(0, 61))])
            paid = None if due is None or rng.random() < 0.2 else due + rng.choice([0, 0, 1, 30, 45, 400, -20])
            rows.append({"sk_id_prev": credit, "sk_id_curr": 1, "num_instalment_number": n, "days_instalment": due, "days_entry_payment": paid})
    payments = make_tables(spark, [], pay=rows + rows[:20]).payments
    payments.write.parquet(str(tmp_path / "installment_payments.parquet"))
    con = duck_over(tmp_path / "installment_payments.parquet")
    assert rows_of(arrears.delinquency_roll_rates(payments)) == sql_rows(con, arrears.DELINQUENCY_ROLL_RATES_SQL)


def duck_over(path):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW installment_payments AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


@pytest.mark.parametrize("size,top", [(150, 0.3), (3000, 0.08)])
def test_loss_quantiles_match_a_simulation(size, top):
    rng = np.random.default_rng(1)
    pd = rng.choice([0.0, 0.02, top, 1.0], size, p=[0.05, 0.5, 0.44, 0.01])
    loss = np.round(rng.lognormal(12, 0.6, size)) * 0.45
    levels = sorted(set(pd))
    sums = np.array([[(loss[pd == p] ** k).sum() for k in (1, 2, 3)] for p in levels])
    found = loss_distribution.loss_quantiles(np.array(levels), sums, loss_distribution.CONFIDENCES, 0.15)
    limits = np.array([loss_distribution.NormalDist().inv_cdf(p) if 0 < p < 1 else (-np.inf, np.inf)[int(p)] for p in pd])
    runs = np.concatenate([(np.sqrt(0.15) * rng.standard_normal((2000, 1)) + np.sqrt(0.85) * rng.standard_normal((2000, size)) < limits) @ loss
                           for _ in range(60)])
    assert found == pytest.approx(np.quantile(runs, loss_distribution.CONFIDENCES), rel=0.05)
    assert found == sorted(found)


def auc(score, label) -> float:
    bad, good = score[label == 1], score[label == 0]
    return float((bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2)


def test_default_model_ranks_better_and_never_sees_its_own_fold(spark, sf001):
    t = read_lending_tables(spark, sf001)
    profile = jobs.profile_table(spark, sf001)
    found = default_model.default_probability_model(profile, t.applications).toPandas().sort_values("customer_id")
    label = t.applications.select("sk_id_curr", "target").toPandas().sort_values("sk_id_curr")["target"].to_numpy()
    score = scoring.weighted_risk_score(profile).toPandas().sort_values("customer_id")["risk_score"].to_numpy()
    pd = found["pd"].to_numpy()
    assert len(pd) == len(label) and ((pd >= 0) & (pd <= 1)).all()
    assert auc(pd, label) >= auc(score, label) + 0.1 and abs(pd.mean() / label.mean() - 1) < 0.1
    turned = t.applications.withColumn("target", F.when(F.col("sk_id_curr") % 5 == 2, 1 - F.col("target")).otherwise(F.col("target")))
    again = default_model.default_probability_model(profile, turned).toPandas().sort_values("customer_id")
    own = found["fold"].to_numpy() == 2
    assert again["pd"].to_numpy()[own] == pytest.approx(pd[own], abs=1e-9)
    assert not np.allclose(again["pd"].to_numpy()[~own], pd[~own])


def test_models_without_two_outcomes(spark):
    t = make_tables(spark, [{"sk_id_curr": i, "target": 0} for i in range(1, 7)])
    from riskloom.operators.profile import risk_summary

    profile = risk_summary(t)
    assert {r.pd for r in default_model.default_probability_model(profile, t.applications).collect()} == {0.0}
    ranked = drivers.risk_driver_ranking(profile).collect()
    assert len(ranked) == 17 and all(r.auc is None and r.driver_rank is None for r in ranked)


def test_record_appears_once_and_in_order(spark, tmp_path):
    records = Records(spark, str(tmp_path / "records"))
    assert records.newest() is None
    assert [records.add({"n": i}) for i in range(12)] == list(range(12)) and records.add({"n": "late"}, 3) == 3
    assert records.newest() == {"n": 11} and records.read(3) == {"n": 3} and records.numbers() == list(range(12))


def test_dashboard_changes_all_tables_at_once_or_none(spark, tmp_path, monkeypatch):
    apps = [{"sk_id_curr": i, "target": i % 2} for i in range(1, 9)]
    path = str(tmp_path / "dashboard")
    first = {r.table_name: r.row_count for r in dashboard.refresh_dashboard(make_tables(spark, apps), path).collect()}
    assert len(first) == 11 and first["risk_summary"] == 8
    opened = dashboard.dashboard_table(spark, path, "risk_summary")
    more = make_tables(spark, [*apps, {"sk_id_curr": 9}])

    def stop(*_):
        raise RuntimeError("stopped")  # after most tables of the new release were written

    with monkeypatch.context() as patch:
        patch.setitem(dashboard.DASHBOARD, "expected_loss_breakdown", ("Expected Loss", stop))
        with pytest.raises(RuntimeError):
            dashboard.refresh_dashboard(more, path)
    assert {r.table_name: r.row_count for r in dashboard.published_tables(spark, path).collect()} == first
    twice = make_tables(spark, [*apps, apps[0]])  # a repeated applicant breaks an invariant of the profile
    assert {r.table_name: r.row_count for r in dashboard.refresh_dashboard(twice, path).collect()} == first
    dashboard.refresh_dashboard(more, path)
    assert dashboard.dashboard_table(spark, path, "portfolio_kpis").first()[0] == 9
    assert opened.count() == 8


def test_merge_stopped_while_its_files_were_put_in_place(spark, sf001, tmp_path):
    t = read_lending_tables(spark, sf001)
    early = F.coalesce(F.col("days_instalment") < -1000, F.lit(False))
    path = str(tmp_path / "profile")
    incremental.build_versioned_profile(LendingTables(t.applications, t.bureau, t.prior, t.payments.where(early)), path)
    # half of the next version's files, without its record
    incremental.read_profile(spark, path).limit(700).write.parquet(f"{path}/version=1")
    merged = incremental.merge_payment_load(path, t.payments.where(~early), t.applications, "late")
    assert rows_of(merged) == rows_of(jobs.profile_table(spark, sf001))


def test_profile_name_changes_only_when_published(spark, sf001, data_root):
    published = jobs.risk_summary(spark, sf001).count()
    other = os.path.join(data_root, "sf0.001")
    assert jobs.portfolio_kpis(spark, other).first()[0] != published
    assert spark.table("risk_summary").count() == published


def test_compaction_keeps_every_row_and_removes_what_it_covers(spark, sf001, tmp_path, monkeypatch):
    payments = read_lending_tables(spark, sf001).payments
    parts = payments.randomSplit([0.3, 0.3, 0.4], seed=3)
    path, incoming = str(tmp_path / "store"), str(tmp_path / "incoming")
    store = PaymentStore(spark, path)

    def arrive(part):
        part.repartition(3).write.mode("append").parquet(incoming)
        run_to_end(store.run(open_stream(spark, incoming, payments.schema, 1), compact_every=2))

    arrive(parts[0])
    store.compact()
    assert os.listdir(f"{path}/batches") == [] and len(os.listdir(f"{path}/folded")) == 1
    arrive(parts[1])
    with monkeypatch.context() as patch:  # a stop after the snapshot was written and before it was recorded
        patch.setattr(Records, "add", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.compact()
    store = PaymentStore(spark, path)  # a new run goes on from the stored progress
    arrive(parts[2])
    store.compact()
    store.compact()
    assert rows_of(store.features()) == sql_rows(duck(sf001), features.PAYMENT_FEATURES_SQL)


def test_public_release_leaves_nobody_alone(spark, sf001):
    personal = release.PERSONAL
    profile = jobs.profile_table(spark, sf001)
    left = [tuple(r) for r in profile.select(*personal, "loan_amount").collect()]
    want = Counter()
    for hidden in range(len(personal) + 1):
        keep = len(personal) - hidden
        groups = Counter(r[:keep] for r in left)
        want.update({(*g, *[None] * hidden, hidden): n for g, n in groups.items() if n >= 10})
        left = [r for r in left if groups[r[:keep]] < 10]
    got = release.public_release(profile).groupBy(*personal, "hidden_columns").count().collect()
    assert {tuple(r)[:-1]: r["count"] for r in got} == want and min(want.values()) >= 10


def test_adjusted_odds_solve_the_penalised_model(spark, sf001):
    applications = read_lending_tables(spark, sf001).applications
    found = high_risk.adjusted_default_odds(applications).collect()
    effect = {(r.attribute, r.value): np.log(r.adjusted_odds) for r in found}
    profile = jobs.profile_table(spark, sf001).select("defaulted", *high_risk._ADJUSTED).collect()
    logit = np.array([sum(effect[a, r[a]] for a in high_risk._ADJUSTED) for r in profile])
    label = np.array([r.defaulted for r in profile])
    low, high = -20.0, 20.0
    for _ in range(80):  # the constant makes the mean probability equal the share of defaults
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-logit - middle))).sum() < label.sum() else (low, middle)
    error = label - 1 / (1 + np.exp(-logit - low))
    for (attribute, value), size in effect.items():  # at the optimum every effect equals its summed error
        assert sum(e for e, r in zip(error, profile, strict=True) if r[attribute] == value) == pytest.approx(size, abs=1e-5)

"""Loads, exports, streams and refreshes survive restarts and reruns without losing or doubling rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from builders import make_tables
from conftest import rows_of
from riskloom.operators import features, profile, trend
from riskloom.functions import numeric
from riskloom.plans import folder_jobs, incremental
from riskloom.sources import staging
from riskloom.sources.tables import LendingTables, read_lending_tables, table_path
from riskloom.streaming import jobs as streams


def test_colliding_column_names_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "Amt long, AMT long")
    with pytest.raises(ValueError):
        staging.normalize_columns(df)


def test_batched_load_resumes_without_doubling(spark, sf001, tmp_path):
    source = table_path(sf001, "installment_payments")
    out = str(tmp_path / "staging")
    first = staging.stage_installment_payments(spark, source, out, batch_rows=12_000, max_batches=2)
    full = spark.read.parquet(source)
    assert 0 < first.count() < full.count()
    done = staging.stage_installment_payments(spark, source, out, batch_rows=12_000)
    again = staging.stage_installment_payments(spark, source, out, batch_rows=12_000)
    lowered = full.toDF(*[c.lower() for c in full.columns])
    for staged in (done, again):
        assert staged.count() == full.count()
        assert staged.exceptAll(lowered).count() == 0 and lowered.exceptAll(staged).count() == 0


def _payment_rows(start: int, n: int):
    # Invented payment rows, some late, some undated, one pooled applicant.
    return [{"sk_id_prev": i % 7, "sk_id_curr": 1 if i % 3 == 0 else 10 + i % 11, "num_instalment_number": i,
             "days_instalment": None if i % 17 == 0 else -float(30 + (i * 13) % 1700),
             "days_entry_payment": None if i % 19 == 0 else -float(30 + (i * 13) % 1700) + (i % 5) - 2,
             "amt_payment": float(i % 90) + 0.5} for i in range(start, start + n)]


def test_streams_restart_without_double_counting(spark, tmp_path):
    landing = tmp_path / "landing"
    rows = []
    stream_schema = make_tables(spark, [{"sk_id_curr": 1}]).payments.schema
    tables_out, ck = str(tmp_path / "features"), str(tmp_path / "ck")
    trend_out, tck = str(tmp_path / "trend"), str(tmp_path / "tck")
    for part in range(3):
        batch = _payment_rows(part * 200, 200)
        rows += batch
        make_tables(spark, [{"sk_id_curr": 1}], pay=batch).payments.write.parquet(str(landing / f"part={part}x"))
        for _ in range(2):  # a rerun over the same files adds nothing
            stream = streams.open_stream(spark, str(landing), stream_schema)
            streams.run_to_end(streams.start_payment_features(stream, tables_out, ck))
            stream = streams.open_stream(spark, str(landing), stream_schema)
            streams.run_to_end(streams.start_payment_trend(stream, trend_out, tck))
        if part == 1:
            streams.snapshot_payment_features(spark, tables_out, str(tmp_path / "snap"))
    batch_payments = make_tables(spark, [{"sk_id_curr": 1}], pay=rows).payments
    expected = rows_of(features.payment_features(batch_payments))
    assert rows_of(streams.read_payment_features(spark, tables_out)) == expected
    assert rows_of(streams.read_payment_features(spark, tables_out, str(tmp_path / "snap"))) == expected
    assert rows_of(streams.read_payment_trend(spark, trend_out)) == rows_of(trend.payment_trend(batch_payments))


def test_incremental_refresh_equals_full_build(spark, sf001, tmp_path):
    t = read_lending_tables(spark, sf001)
    early = F.col("days_instalment") < -1460
    first = LendingTables(t.applications, t.bureau, t.prior, t.payments.where(early))
    second = t.payments.where(~F.coalesce(early, F.lit(False)))
    path = str(tmp_path / "profile")
    incremental.build_versioned_profile(first, path)
    merged = incremental.merge_payment_load(path, second, t.applications, "second")
    rerun = incremental.merge_payment_load(path, second, t.applications, "second")
    full = rows_of(profile.risk_summary(t))
    assert rows_of(merged) == full
    assert rows_of(rerun) == full
    assert rows_of(incremental.compact_profile(spark, path)) == full


def test_a_small_load_writes_only_changed_applicants(spark, sf001, tmp_path):
    t = read_lending_tables(spark, sf001)
    path = str(tmp_path / "profile")
    incremental.build_versioned_profile(t, path)
    some = [r.SK_ID_CURR for r in t.applications.select("SK_ID_CURR").limit(5).collect()]
    load = t.payments.where(F.col("sk_id_curr").isin(some) & F.col("days_entry_payment").isNotNull() & F.col("days_instalment").isNotNull())
    incremental.merge_payment_load(path, load, t.applications, "small")
    written = spark.read.parquet(path).where("version = 1").count()
    assert written == load.select("sk_id_curr").distinct().count()


class _Stop(Exception):
    pass


def test_a_load_stopped_before_its_first_record_keeps_every_row(spark, sf001, tmp_path, monkeypatch):
    source, out = table_path(sf001, "installment_payments"), str(tmp_path / "staging")
    write = staging._write_json_line

    def stop(spark, path, record, mode):
        if mode == "append":
            raise _Stop
        write(spark, path, record, mode)

    monkeypatch.setattr(staging, "_write_json_line", stop)
    with pytest.raises(_Stop):
        staging.stage_installment_payments(spark, source, out, batch_rows=6_000)
    monkeypatch.undo()
    staged = staging.stage_installment_payments(spark, source, out, batch_rows=6_000)
    full = spark.read.parquet(source)
    lowered = full.toDF(*[c.lower() for c in full.columns])
    assert staged.count() == full.count() and staged.exceptAll(lowered).count() == 0


def test_a_replaced_extract_and_a_much_repeated_row_load_whole(spark, tmp_path):
    source, out = str(tmp_path / "payments.parquet"), str(tmp_path / "staging")
    first = make_tables(spark, [{"sk_id_curr": 1}], pay=_payment_rows(0, 400)).payments
    first.write.parquet(source)
    assert staging.stage_installment_payments(spark, source, out, batch_rows=50).count() == 400
    again = make_tables(spark, [{"sk_id_curr": 1}], pay=_payment_rows(0, 1) * 90 + _payment_rows(5, 10)).payments
    again.write.mode("overwrite").parquet(source)
    staged = staging.stage_installment_payments(spark, source, out, batch_rows=50)
    assert rows_of(staged) == rows_of(again)


def test_streams_read_tables_of_one_and_of_many_files(spark, sf001, tmp_path):
    t = read_lending_tables(spark, sf001)
    t.payments.repartition(3).write.parquet(str(tmp_path / "installment_payments.parquet"))
    expected = rows_of(trend.payment_trend(t.payments))
    for i, folder in enumerate((sf001, str(tmp_path))):
        out, checkpoint = str(tmp_path / f"trend{i}"), str(tmp_path / f"checkpoint{i}")
        stream = streams.open_stream(spark, f"{table_path(folder, 'installment_payments')}*", t.payments.schema)
        streams.run_to_end(streams.start_payment_trend(stream, out, checkpoint))
        assert rows_of(streams.read_payment_trend(spark, out)) == expected


def test_a_report_opened_before_a_rebuild_still_finishes(spark, sf001):
    opened = folder_jobs.portfolio_kpis(spark, sf001)
    folder_jobs.risk_summary(spark, sf001)
    assert opened.count() == 1
    assert spark.newSession().sql("SELECT count(*) FROM risk_summary").first()[0] > 0


def test_large_numbers_survive_rounding(spark):
    df = spark.createDataFrame([(1e20,), (-3.5e25,), (1e15,), (12.499999999999998,), (float("nan"),), (float("inf"),)], "x double")
    expected = [1e20, -3.5e25, 1e15, 13.0, None, None]
    assert [r[0] for r in df.select(numeric.rnd("x", 0)).collect()] == expected
    assert [r[0] for r in df.selectExpr(numeric.rnd_sql("x", 0)).collect()] == expected


def test_csv_extract_is_staged_with_types_and_null_tokens(spark, tmp_path):
    # Made-up extract: upper-case headers, reordered and extra columns, an empty number, an NA token,
    # a quoted field with a comma and a doubled quote, and a day offset written as -30.0.
    src = tmp_path / "bureau.csv"
    src.write_text(
        "CREDIT_TYPE,SK_ID_BUREAU,SK_ID_CURR,CREDIT_ACTIVE,CREDIT_CURRENCY,DAYS_CREDIT,CREDIT_DAY_OVERDUE,"
        "DAYS_CREDIT_ENDDATE,AMT_CREDIT_SUM,AMT_CREDIT_SUM_DEBT,AMT_CREDIT_SUM_OVERDUE,EXTRA_NOTE\n"
        '"Loan, ""special""",1,100,Active,currency 1,-300,0,-30.0,,NA,0.0,x\n'
        "Credit card,2,101,Closed,currency 2,-20,5,,1000.5,10.0,0.0,NA\n")
    out = str(tmp_path / "staging")
    staged = staging.stage_extract(spark, str(src), "bureau_credits", out)
    rows = {r.sk_id_bureau: r for r in staged.collect()}
    types = dict(staged.dtypes)
    again = staging.stage_extract(spark, str(src), "bureau_credits", out)
    assert again.count() == 2
    assert rows[1].credit_type == 'Loan, "special"' and rows[1].amt_credit_sum is None
    assert rows[1].amt_credit_sum_debt is None and rows[1].days_credit_enddate == -30.0
    assert rows[2].extra_note is None and rows[2].amt_credit_sum == 1000.5
    assert types["sk_id_curr"] == "bigint" and types["days_credit_enddate"] == "double"


def test_colliding_csv_headers_fail_before_writing(spark, tmp_path):
    src = tmp_path / "apps.csv"
    src.write_text("SK_ID_CURR,sk_id_curr\n1,2\n")
    with pytest.raises(ValueError):
        staging.stage_extract(spark, str(src), "loan_applications", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_grouped_batches_resume_without_doubling(spark, sf001, tmp_path):
    full = spark.read.parquet(table_path(sf001, "installment_payments"))
    staged = staging.typed(staging.normalize_columns(full), staging.STAGING_TYPES["installment_payments"])
    path, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    assert not staging.append_batches(staged, path, progress, batch_rows=6_000, max_batches=1, max_jobs=3)
    partial = spark.read.parquet(path).count()
    assert 0 < partial < full.count()
    assert staging.append_batches(staged, path, progress, batch_rows=6_000, max_jobs=3)
    loaded = spark.read.parquet(path)
    assert loaded.groupBy("load_batch").count().agg(F.max("count")).first()[0] <= 6_000
    back = loaded.drop("load_batch")
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def test_a_row_repeated_beyond_the_batch_size_is_spread_over_batches(spark, tmp_path):
    rows = spark.range(300).selectExpr("if(id < 200, 7, id) as key", "if(id < 200, null, 'x') as note")
    path = str(tmp_path / "table")
    assert staging.append_batches(rows, path, str(tmp_path / "progress"), batch_rows=48)
    loaded = spark.read.parquet(path)
    assert loaded.groupBy("load_batch").count().agg(F.max("count")).first()[0] <= 48
    back = loaded.drop("load_batch")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_checksums_do_not_depend_on_the_order_of_rows(spark):
    values = [round(1e7 / k + k * 0.37, 2) for k in range(1, 3000)]
    for rows in (values, values[::-1]):
        table = spark.createDataFrame([(v,) for v in rows], "amount double").repartition(7)
        assert staging.column_report({"t": table}).first()["checksum"] == math.fsum(values)
    endless = spark.createDataFrame([(1.5,), (math.inf,)], "amount double")
    assert staging.column_report({"t": endless}).first()["checksum"] == math.inf


def test_a_load_scans_its_source_twice_and_writes_one_file_a_batch(spark, tmp_path):
    rows = spark.range(1200).selectExpr("if(id % 5 = 0, null, id div 2) as key", "if(id % 7 = 0, null, 'x') as note").repartition(6)
    path, progress = tmp_path / "table", str(tmp_path / "progress")
    assert staging.append_batches(rows, str(path), progress, batch_rows=200)
    plan = staging._read_json_lines(spark, f"{progress}/plan")[0]
    done = sorted(r["batches"] for r in staging._read_json_lines(spark, f"{progress}/loaded"))
    assert done == [0, -(-plan["batches"] // 2), plan["batches"]]
    assert len(list(path.glob("load_batch=*/part-*"))) == len(list(path.glob("load_batch=*"))) == plan["batches"]
    back = spark.read.parquet(str(path)).drop("load_batch")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0

"""Staging loads: raw extracts to typed tables with lower-cased column names.

A raw extract is read with its own schema (CSV extracts as text columns named
by their header, Parquet extracts as they are), its column names are
lower-cased -- names that collide after that make the load fail before
anything is written -- and its columns are cast by name to the staging
types.  Values are never trimmed, filled or de-duplicated.

The payments extract is loaded in batches of bounded size.  Rows are dealt
to batches by a hash of the whole row, so the assignment depends only on the
data, not on how files are split into tasks; the plan (batch count and the
largest batch) and each finished group of batches are recorded beside the table.
A group is written by one job and recorded by one write after it, so it is either
done or redone as a whole: a stopped load finishes with every source row exactly
once.  The first group replaces the table.  An extract that was replaced under the
same name has another size or date and is loaded anew.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.sources.sinks import CSV_READ_OPTIONS
from riskloom.sources.tables import APPLICATIONS, BUREAU, PAYMENTS, PRIOR, table_state

# Staging table name of each raw extract.
STAGING_NAMES = {
    APPLICATIONS: "stg_application",
    BUREAU: "stg_bureau",
    PRIOR: "stg_previous_application",
    PAYMENTS: "stg_installments_payments",
}

# Staging column types by lower-cased name.
STAGING_TYPES = {
    APPLICATIONS: (
        ("sk_id_curr", "bigint"), ("target", "bigint"), ("name_contract_type", "string"),
        ("code_gender", "string"), ("flag_own_car", "string"), ("cnt_children", "bigint"),
        ("amt_income_total", "double"), ("amt_credit", "double"), ("amt_annuity", "double"),
        ("amt_goods_price", "double"), ("name_income_type", "string"), ("name_education_type", "string"),
        ("name_family_status", "string"), ("days_birth", "bigint"), ("days_employed", "bigint"),
        ("occupation_type", "string"), ("organization_type", "string"), ("region_rating_client", "bigint"),
        ("ext_source_2", "double")),
    BUREAU: (
        ("sk_id_curr", "bigint"), ("sk_id_bureau", "bigint"), ("credit_active", "string"),
        ("credit_currency", "string"), ("days_credit", "bigint"), ("credit_day_overdue", "bigint"),
        ("days_credit_enddate", "double"), ("amt_credit_sum", "double"), ("amt_credit_sum_debt", "double"),
        ("amt_credit_sum_overdue", "double"), ("credit_type", "string")),
    PRIOR: (
        ("sk_id_prev", "bigint"), ("sk_id_curr", "bigint"), ("name_contract_type", "string"),
        ("amt_annuity", "double"), ("amt_application", "double"), ("amt_credit", "double"),
        ("name_contract_status", "string"), ("days_decision", "bigint"), ("cnt_payment", "double"),
        ("name_client_type", "string")),
    PAYMENTS: (
        ("sk_id_prev", "bigint"), ("sk_id_curr", "bigint"), ("num_instalment_version", "double"),
        ("num_instalment_number", "bigint"), ("days_instalment", "double"), ("days_entry_payment", "double"),
        ("amt_instalment", "double"), ("amt_payment", "double")),
}

# Largest payments batch, in rows.
BATCH_ROWS = 200_000
# Texts that stand for a missing value in a CSV extract.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Every field is read as it stands, and a row with too many or too few fields stops the load.
CSV_TEXT_OPTIONS = {**CSV_READ_OPTIONS, "lineSep": "\n", "mode": "FAILFAST"}


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV extract with a header line as text columns; marks for missing values become NULL.

    Nothing is guessed from the data, so a column can't change its type with the rows that arrive;
    ``typed`` gives the columns their types by name.  Two names that differ only in case fail the load.
    """
    header = spark.read.options(**{**CSV_TEXT_OPTIONS, "header": "false"}).csv(path).first()
    if header is None:
        raise ValueError(f"{path} has no header line")
    names = [str(v) for v in header]
    check_names(names)
    schema = StructType([StructField(n, StringType()) for n in names])
    texts = spark.read.options(**CSV_TEXT_OPTIONS).schema(schema).csv(path)
    return texts.select(*[F.when(~F.col(f"`{n}`").isin(*NULL_TOKENS), F.col(f"`{n}`")).alias(n) for n in names])


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Open a raw extract by its file type: CSV when the path ends in .csv, else Parquet."""
    return csv_ingest(spark, path) if path.lower().endswith(".csv") else spark.read.parquet(path)


def check_names(names: Sequence[str]) -> list[str]:
    """Lower-cased names; raise ``ValueError`` if two of them collide."""
    lowered = [c.lower() for c in names]
    clashes = sorted({n for n in lowered if lowered.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after lower-casing: {clashes}")
    return lowered


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; raise ``ValueError`` if two names then collide."""
    return df.toDF(*check_names(df.columns))


def typed(df: DataFrame, types: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast the known columns by name; other source columns are kept as they are.

    Whole numbers in text may end in ``.0``, as tools write them that hold missing values as NaN.
    """
    known, given = dict(types), dict(df.dtypes)

    def cast(name: str) -> Column:
        value = F.col(f"`{name}`")
        if known[name] == "bigint" and given[name] == "string":
            value = F.regexp_replace(value, r"\.0+$", "")
        return value.cast(known[name]).alias(name)

    return df.select(*[cast(c) if c in known else F.col(f"`{c}`") for c in df.columns])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole content of the table at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_extract(spark: SparkSession, source: str, raw_name: str, folder: str) -> DataFrame:
    """Stage one raw extract as its staging table under ``folder``, replacing earlier contents."""
    staged = typed(normalize_columns(read_extract(spark, source)), STAGING_TYPES[raw_name])
    return replace_table(staged, f"{folder.rstrip('/')}/{STAGING_NAMES[raw_name]}")


def _read_json_lines(spark: SparkSession, path: str) -> list[dict]:
    try:
        return [json.loads(r.value) for r in spark.read.text(path).collect()]
    except Exception as exc:  # a missing folder means nothing recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def _write_json_line(spark: SparkSession, path: str, record: Mapping, mode: str) -> None:
    spark.createDataFrame([(json.dumps(dict(record), sort_keys=True),)], "value string") \
        .coalesce(1).write.mode(mode).text(path)


def plan_batches(df: DataFrame, batch_rows: int = BATCH_ROWS) -> tuple[int, int]:
    """Choose a batch count so that every hash batch holds at most ``batch_rows`` rows.

    Returns the batch count and the largest batch; each try is one
    aggregate that brings a single row to the driver.  Copies of one row share a
    batch, so a row that repeats more often than ``batch_rows`` makes its batch larger.
    """
    total = df.count()
    batches = max(1, math.ceil(total / (batch_rows * 0.8)))
    most = batches * MAX_SPLIT
    while True:
        largest = (df.groupBy(_batch_of(df, batches).alias("b")).agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.max("n")).first()[0]) or 0
        if largest <= batch_rows or batches >= most:
            return batches, int(largest)
        batches *= 2


def _batch_of(df: DataFrame, batches: int):
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(batches)).cast("int")


def part_copies(df: DataFrame, size: int) -> DataFrame:
    """The rows of ``df`` with ``copies_part``, a number that at most ``size`` copies of a row share."""
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    parts = counted.withColumn("copies_part", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / size))))
    here = F.least(F.lit(size), F.col("copies") - F.col("copies_part") * size).cast("int")
    return parts.withColumn("copies", F.explode(F.sequence(F.lit(1), here))).drop("copies")


# How many times smaller batches may get in the search for an even deal; beyond it only copies of one row are left.
MAX_SPLIT = 16
# Most jobs that write the batches of one load: one replaces the table, one appends.  Each job scans the whole source,
# so more of them cost a scan each on every load, to save part of a job after a stop.
MAX_LOAD_JOBS = 2


def append_batches(df: DataFrame, path: str, progress: str, batch_rows: int = BATCH_ROWS,
                   max_batches: int | None = None, max_jobs: int = MAX_LOAD_JOBS,
                   state: Sequence[int] = ()) -> bool:
    """Load ``df`` into the table at ``path`` in bounded batches; return True when complete.

    Every batch is its own ``load_batch`` partition and is written by one task, so a
    task sorts no more than a batch, and files don't multiply with the source's splits.
    Consecutive batches are written together by one job (at most ``max_jobs`` jobs, so the
    source is scanned at most that many times); the first job replaces the
    table, later ones replace only their own partitions, which appends
    them.  ``progress`` records the plan and how many batches are finished; with
    ``max_batches`` this call stops after that many batches, and the
    next call continues where it stopped.  ``state`` tells apart versions of
    the source that have the same file names.
    """
    spark = df.sparkSession
    source = {"files": sorted(df.inputFiles()), "columns": df.columns, "state": list(state)}
    plans = _read_json_lines(spark, f"{progress}/plan")
    plan = plans[0] if plans else None
    part = max(1, batch_rows // MAX_SPLIT)
    if plan is None or plan["source"] != source or plan["batch_rows"] != batch_rows:
        batches, largest = plan_batches(df, batch_rows)
        parted = largest > batch_rows
        if parted:
            batches, largest = plan_batches(part_copies(df, part), batch_rows)
        plan = {"source": source, "batch_rows": batch_rows, "batches": batches, "largest": largest, "parted": parted}
        _write_json_line(spark, f"{progress}/loaded", {"batches": 0}, "overwrite")
        _write_json_line(spark, f"{progress}/plan", plan, "overwrite")
    loaded = max((r["batches"] for r in _read_json_lines(spark, f"{progress}/loaded")), default=0)
    batches = plan["batches"]
    per_job = max(1, math.ceil(batches / max_jobs))
    rows = part_copies(df, part) if plan.get("parted") else df
    rows = rows.withColumn("load_batch", _batch_of(rows, batches)).select(*[f"`{c}`" for c in df.columns], "load_batch")
    ran = 0
    while loaded < batches:
        if max_batches is not None and ran >= max_batches:
            return False
        stop = min(loaded + per_job, batches)
        if max_batches is not None:
            stop = min(stop, loaded + max_batches - ran)
        wave = rows.where((F.col("load_batch") >= loaded) & (F.col("load_batch") < stop))
        wave = wave.repartitionById(stop - loaded, F.col("load_batch") - loaded)
        mode = "dynamic" if loaded else "static"
        wave.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("load_batch").parquet(path)
        _write_json_line(spark, f"{progress}/loaded", {"batches": stop}, "append")
        ran, loaded = ran + stop - loaded, stop
    return True


def stage_installment_payments(spark: SparkSession, source: str, folder: str, batch_rows: int = BATCH_ROWS,
                               max_batches: int | None = None) -> DataFrame:
    """Stage the payments extract in batches of at most ``batch_rows`` rows; return the staged rows."""
    staged = typed(normalize_columns(read_extract(spark, source)), STAGING_TYPES[PAYMENTS])
    name = STAGING_NAMES[PAYMENTS]
    path = f"{folder.rstrip('/')}/{name}"
    append_batches(staged, path, f"{folder.rstrip('/')}/_load_progress/{name}", batch_rows, max_batches,
                   state=table_state(spark, source))
    return spark.read.parquet(path).drop("load_batch")


def load_staging_tables(spark: SparkSession, sources: Mapping[str, str], folder: str,
                        batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Load the four raw extracts into their staging tables and report rows and columns written.

    ``sources`` maps each raw table name to its file.  The report's counts
    are read back from the written tables.
    """
    report = []
    for raw_name in (APPLICATIONS, BUREAU, PRIOR, PAYMENTS):
        if raw_name == PAYMENTS:
            table = stage_installment_payments(spark, sources[raw_name], folder, batch_rows)
        else:
            table = stage_extract(spark, sources[raw_name], raw_name, folder)
        report.append(table.agg(F.lit(STAGING_NAMES[raw_name]).alias("table_name"),
                                F.count(F.lit(1)).alias("row_count"),
                                F.lit(len(table.columns)).cast("bigint").alias("column_count")))
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out


def column_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each column of the given tables: rows, NULLs, distinct values and a checksum.

    The checksum adds up a number column, or the characters of a text column.  Equal values are counted first,
    for all columns at once, so each table is read once and a column's distinct values never meet in one task.
    Whole numbers, other numbers and texts are counted as they are; only distinct values are measured for the checksum.
    """
    amount = F.coalesce(F.col("whole").cast("double"), "number", F.char_length("text").cast("double"))
    # whole numbers add up exactly, so the order of the rows doesn't show in the checksum
    whole = F.rint("amount")
    part = F.nanvl(F.col("amount") - whole, F.lit(0.0))
    report = None
    for name, table in tables.items():
        cells = []
        for at, (column, kind) in enumerate(table.dtypes):
            value, none = F.col(f"`{column}`"), F.lit(None)
            cells.append(F.struct(F.lit(at).alias("at"), (value if kind == "bigint" else none).cast("bigint").alias("whole"),
                                  (none if kind in ("bigint", "string") else value).cast("double").alias("number"),
                                  (none if kind in ("bigint", "double") else value).cast("string").alias("text")))
        counted = (table.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
                   .groupBy("at", "whole", "number", "text").agg(F.count(F.lit(1)).alias("n")))
        # an empty table still has its columns
        known = table.sparkSession.range(len(table.columns)).selectExpr(
            "int(id) as at", "bigint(null) as whole", "double(null) as number", "string(null) as text", "0L as n")
        rows = counted.unionByName(known).select("at", "n", amount.alias("amount")).groupBy("at").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("amount").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.count("amount").alias("distinct_count"), (F.sum(whole * F.col("n")) + F.sum(part * F.col("n"))).alias("checksum"))
        names, kinds = zip(*table.dtypes, strict=True)
        rows = rows.select(F.lit(name).alias("table_name"), F.get(F.lit(list(names)), "at").alias("column_name"),
                           F.get(F.lit(list(kinds)), "at").alias("data_type"), *rows.columns[1:])
        report = rows if report is None else report.unionByName(rows)
    return report


def load_csv_extracts(spark: SparkSession, sources: Mapping[str, str], folder: str) -> DataFrame:
    """Load CSV extracts into their staging tables below ``folder`` and report every column as loaded.

    ``sources`` maps each raw table name to its CSV file or folder of files.  Quoted fields may hold line breaks, so a
    file is read by one task; large extracts should arrive as folders of several files.
    """
    staged = {}
    for raw_name, source in sources.items():
        rows = typed(normalize_columns(csv_ingest(spark, source)), STAGING_TYPES[raw_name])
        staged[STAGING_NAMES[raw_name]] = replace_table(rows, f"{folder.rstrip('/')}/{STAGING_NAMES[raw_name]}")
    return column_report(staged)


def _stage_sql(raw_name: str) -> str:
    cols = ", ".join(f"{c.upper()}::{'VARCHAR' if t == 'string' else t.upper()} AS {c}"
                     for c, t in STAGING_TYPES[raw_name])
    return f"SELECT {cols} FROM {raw_name}"


# Reference SQL (DuckDB over the raw tables) for the staged rows and the load report.
STAGE_APPLICATIONS_SQL = _stage_sql(APPLICATIONS)
STAGE_BUREAU_CREDITS_SQL = _stage_sql(BUREAU)
STAGE_PRIOR_APPLICATIONS_SQL = _stage_sql(PRIOR)
STAGE_INSTALLMENT_PAYMENTS_SQL = _stage_sql(PAYMENTS)
LOAD_STAGING_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{STAGING_NAMES[n]}' AS table_name, count(*)::BIGINT AS row_count, "
    f"{len(STAGING_TYPES[n])}::BIGINT AS column_count FROM {n}" for n in (APPLICATIONS, BUREAU, PRIOR, PAYMENTS))


def _column_report_sql(raw_name: str, column: str, kind: str) -> str:
    number = f"length({column})" if kind == "string" else column
    return (f"SELECT '{STAGING_NAMES[raw_name]}' AS table_name, '{column}' AS column_name, '{kind}' AS data_type, "
            f"count(*)::BIGINT AS row_count, (count(*) - count({column}))::BIGINT AS null_count, "
            f"count(DISTINCT {column})::BIGINT AS distinct_count, fsum({number}) AS checksum FROM {raw_name}")


LOAD_CSV_EXTRACTS_SQL = "\nUNION ALL\n".join(
    _column_report_sql(n, c, t) for n in (APPLICATIONS, BUREAU, PRIOR, PAYMENTS) for c, t in STAGING_TYPES[n])

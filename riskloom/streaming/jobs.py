"""Streaming versions of the payment features, the payment trend and the default rates.

Each job is a Structured Streaming aggregation whose running state lives in
Spark's state store under a checkpoint folder, so a stopped job resumes from
its last committed batch without counting a row twice.  Results go to a
table through ``foreachBatch``:

* per-applicant payment figures (unbounded keys) run in update mode; each
  batch writes its changed rows to its own ``batch_id=N`` folder, replacing
  that folder if the batch is replayed.  Readers take the newest row per
  applicant.
* the trend and the income-type rates (a few dozen keys) run in complete
  mode and replace the whole small table each batch.

Buckets are relative due days, not arrival times, so late rows update old
buckets and nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.numeric import pct
from riskloom.operators.features import KEY, finish_payment_features, payment_counts
from riskloom.operators.trend import bucket_counts, with_late_rate
from riskloom.plans.records import Records


def open_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files appearing at ``path`` as a stream with a fixed schema.

    ``path`` is a folder of part files, or a pattern that a single file or such a folder matches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _changelog_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")
    return write


def _replace_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    return write


def _run(query, checkpoint: str, once: bool) -> StreamingQuery:
    query = query.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if once else query.trigger(processingTime="30 seconds")
    return query.start()


def start_payment_features(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep additive per-applicant payment figures current in ``table``."""
    counts = payment_counts(stream)
    return _run(counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(table)), checkpoint, once)


_FIGURES = ("total_installments", "late_payments", "paid_sum", "paid_count")


def _snapshots(spark: SparkSession, snapshots: str) -> Records:
    return Records(spark, f"{snapshots.rstrip('/')}/_finished")


def _newest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """The newest batch that a finished snapshot covers, or None before the first snapshot."""
    numbers = _snapshots(spark, snapshots).numbers()
    return numbers[-1] if numbers else None


def _latest_rows(spark: SparkSession, table: str, snapshots: str | None) -> DataFrame:
    """Newest additive figures per applicant, with the batch they come from.

    With ``snapshots``, the newest snapshot is read together with only the
    changelog batches written after it (the batch folders are pruned by
    their ``batch_id``).
    """
    log = spark.read.parquet(table)
    rows = log.select(KEY, *_FIGURES, "batch_id")
    top = _newest_snapshot(spark, snapshots) if snapshots else None
    if top is not None:
        base = spark.read.parquet(f"{snapshots.rstrip('/')}/upto={top}").select(KEY, *_FIGURES, "batch_id")
        rows = base.unionByName(rows.where(F.col("batch_id") > top))
    return rows.groupBy(KEY).agg(F.max_by(F.struct(*_FIGURES), "batch_id").alias("_s"),
                                 F.max("batch_id").alias("batch_id")).select(KEY, "_s.*", "batch_id")


def read_payment_features(spark: SparkSession, table: str, snapshots: str | None = None) -> DataFrame:
    """Current payment features: the newest row of every applicant in the changelog."""
    return finish_payment_features(_latest_rows(spark, table, snapshots))


def snapshot_payment_features(spark: SparkSession, table: str, snapshots: str) -> int:
    """Write the current figures as a new snapshot ``upto=N`` (N = newest batch folded in); return N.

    Later reads start from the newest snapshot, so their cost follows the
    number of applicants and of newer batches, not the stream's age.
    Without a batch since the newest snapshot nothing is written.
    """
    upto = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    if upto == _newest_snapshot(spark, snapshots):
        return int(upto)
    current = _latest_rows(spark, table, snapshots)
    current.write.mode("overwrite").parquet(f"{snapshots.rstrip('/')}/upto={upto}")
    _snapshots(spark, snapshots).add({}, int(upto))
    return int(upto)


def start_payment_trend(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per-bucket payment and late counts current in ``table``."""
    counts = bucket_counts(stream)
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_writer(table)), checkpoint, once)


def read_payment_trend(spark: SparkSession, table: str) -> DataFrame:
    """Current trend with its late percentage, by bucket."""
    return (with_late_rate(spark.read.parquet(table))
            .select("month_bucket", "total_payments", "late_payments", "late_rate_pct").orderBy("month_bucket"))


def start_default_rates(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep applicants and defaults per income type current in ``table``."""
    counts = (stream.groupBy(F.col("name_income_type").alias("income_type"))
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("target").alias("defaults")))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_writer(table)), checkpoint, once)


def read_default_rates(spark: SparkSession, table: str) -> DataFrame:
    """Current default rate per income type."""
    t = spark.read.parquet(table)
    return (t.select("income_type", F.col("customers").cast("bigint"), F.col("defaults").cast("bigint"),
                     pct("defaults", "customers").alias("default_pct"))
            .orderBy(F.col("income_type").asc_nulls_first()))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

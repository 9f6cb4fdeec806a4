"""Payment figures of a stream, stored batch by batch and compacted from time to time.

Every batch adds one small table of per-applicant counts and sums.  A compaction adds up all finished
batches in a snapshot, records it and then removes what it covers.  Readers take the recorded snapshot and
the finished batches after it, so a stop at any point neither loses nor doubles a row: an unrecorded snapshot is
ignored, and so is a covered batch that is still there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.features import KEY, finish_payment_features, payment_counts
from riskloom.plans.records import Records

_FIGURES = ("total_installments", "late_payments", "paid_sum", "paid_count")
_SCHEMA = f"{KEY} long, total_installments long, late_payments long, paid_sum double, paid_count long"


class PaymentStore:
    """The stored payment figures below ``path``, which belong to one stream and its checkpoint there.

    Only folders that this object wrote itself are ever removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self._finished = Records(spark, f"{self._path}/finished")
        self._snapshots = Records(spark, f"{self._path}/snapshots")
        self._made: dict[str, int] = {}  # folders of this run and the last batch each holds

    def _batch(self, number: int) -> str:
        return f"{self._path}/batches/{number}"

    def _write(self, figures: DataFrame, folder: str, upto: int) -> None:
        self._made[folder] = upto
        figures.select(F.col(KEY).cast("long"), *_FIGURES).write.mode("overwrite").parquet(folder)

    def write_batch(self, batch: DataFrame, number: int) -> None:
        """Store the figures of one batch; a batch that comes again replaces itself."""
        if number <= self._covered()[0]:
            return
        self._write(payment_counts(batch), self._batch(number), number)
        self._finished.add({}, number)

    def _covered(self) -> tuple[int, list[str]]:
        newest = self._snapshots.newest()
        return (newest["upto"], [newest["folder"]]) if newest else (-1, [])

    def _figures(self) -> tuple[int, int, DataFrame]:
        upto, folders = self._covered()
        later = [n for n in self._finished.numbers() if n > upto]
        stored = self._spark.read.schema(_SCHEMA).parquet(*folders, *map(self._batch, later)) if folders or later else (
            self._spark.createDataFrame([], _SCHEMA))
        return upto, max([upto, *later]), stored.groupBy(KEY).agg(*[F.sum(c).alias(c) for c in _FIGURES])

    def features(self) -> DataFrame:
        """The payment features of every applicant over all finished batches."""
        return finish_payment_features(self._figures()[2])

    def compact(self) -> None:
        """Fold all finished batches into one snapshot and remove what it covers; without new batches nothing happens."""
        upto, last, figures = self._figures()
        if last == upto:
            return
        folder = f"{self._path}/folded/{last}-{uuid.uuid4().hex}"
        self._write(figures, folder, last)
        self._snapshots.add({"upto": last, "folder": folder})
        for old in [f for f, held in self._made.items() if held <= last and f != folder]:
            target = self._spark._jvm.org.apache.hadoop.fs.Path(old)
            target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
            del self._made[old]

    def run(self, stream: DataFrame, compact_every: int = 16) -> StreamingQuery:
        """Add the batches of ``stream`` to the store, from where it last stopped, until no input is left.

        Before every ``compact_every``-th batch the finished ones are compacted.
        """
        def write(batch: DataFrame, number: int) -> None:
            if number and number % compact_every == 0:
                self.compact()
            self.write_batch(batch, number)

        return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{self._path}/checkpoint")
                .trigger(availableNow=True).start())

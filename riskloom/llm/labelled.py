"""A bounded sample of labelled documents, brought to the driver as hashed words.

The classifiers of this package are small and learn from a fixed number of documents at
most, whatever the size of the corpus; their scores then cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import LETTERS, LOWER, slices, word_buckets

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """A number from 0 to 4 for every document; fold 0 is kept for testing. A null id is in fold 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(1)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], size: int, bits: int,
                    kinds: np.ndarray = LETTERS) -> dict[str, np.ndarray]:
    """Up to ``size`` labelled documents outside fold 0, in an order that does not depend on storage.

    ``labels`` has ``doc_id`` and ``columns``; labels that are null or contradict each other
    are left out.  Returns ``words`` (an array of hashed words for each whole text), ``lang`` and
    one array for each of ``columns``.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), LOWER):
                buckets, counts = word_buckets(part, bits, kinds)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                rest = [batch.column(i).slice(part.first, part.rows) for i in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(buckets)), *rest],
                                                 ["words", *batch.schema.names[1:]])

    known = labels.where(fold(F.col("doc_id")) != 0).dropna(subset=["doc_id", *columns])
    known = known.groupBy("doc_id").agg(*[F.min(c).alias(f"_{c}") for c in columns], *[F.max(c).alias(f"_max_{c}") for c in columns])
    for c in columns:
        known = known.where(F.col(f"_{c}") == F.col(f"_max_{c}")).drop(f"_max_{c}")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).withColumnRenamed("doc_id", "_id")
    rows = docs.select("text", "lang", "doc_id").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    types = dict(chosen.dtypes)
    schema = "words array<int>, lang string, doc_id long, " + ", ".join(f"_{c} {types[f'_{c}']}" for c in columns)
    found = (rows.select("text", F.col("lang").cast("string"), F.col("doc_id").cast("long"), *[f"_{c}" for c in columns])
             .mapInArrow(hashed, schema).toPandas().sort_values("doc_id", kind="stable"))
    out = {c: found[f"_{c}"].to_numpy() for c in columns}
    return out | {"words": found["words"].to_numpy(), "lang": found["lang"].fillna("").to_numpy()}

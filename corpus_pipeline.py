"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, folder), works on all documents that the one before it left
and returns the documents that go on; the last returns where each piece of them was packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import block_naming, mixing, packing, parity_join, toxicity
from riskloom.llm.corpus_jobs import END_ID, QUALITY_TARGETS, SEQUENCE_LENGTH
from riskloom.llm.storage import Scratch


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a network trained on the labelled ones doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, _labels(spark, folder)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return block_naming.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by four fifths of common five-word shingles."""
    return parity_join.drop_similar(docs)


def mix_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that good text gets its target share of the tokens."""
    return mixing.mix(docs, _labels(spark, folder), 1 - F.col("quality"), QUALITY_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer, END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_by_quality),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

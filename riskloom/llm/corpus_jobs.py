"""Every corpus operator as a job over a data folder.

Each function takes (spark, folder), applies its operator to the whole table and returns
one compact row per document, page or query, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    block_naming,
    hilbert_search,
    license_scan,
    mixing,
    packing,
    parity_join,
    phrase_stripes,
    repeated_spans,
    simhash_index,
    token_archive,
    toxicity,
    url_reputation,
)
from riskloom.llm.storage import Scratch
from riskloom.llm.url_reputation import Rule

SEQUENCE_LENGTH = 1024
END_ID = 2

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

LICENCE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Shares of the tokens for texts labelled as good and as poor.
QUALITY_TARGETS = [0.95, 0.05]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards and read every document back from the files."""
    path = Scratch(spark, "tokens").path("archive")
    token_archive.write_archive(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_archive.read_archive(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, white space aside, and the row of each group that stays."""
    return block_naming.duplicate_groups(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rule or by the reputation of its host."""
    return url_reputation.judge(_table(spark, folder, "pages"), URL_RULES)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a network trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_texts(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return parity_join.similar_documents(_table(spark, folder, "documents"), words=3, percent=90)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.licences(_table(spark, folder, "documents"), LICENCE_PHRASES)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document belongs into a training mix with the wanted share of good text."""
    return mixing.mixing_rates(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                               1 - F.col("quality"), QUALITY_TARGETS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return hilbert_search.nearest(_table(spark, folder, "embeddings"), every=20, count=20)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that stand earlier in the corpus."""
    return repeated_spans.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash_index.near_duplicates(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most often stand together."""
    return phrase_stripes.collocations(_table(spark, folder, "documents"))

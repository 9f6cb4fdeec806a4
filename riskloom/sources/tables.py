"""The four raw lending tables and how to open them.

Each table is one Parquet dataset named after the extract.  Operators refer to
columns in lower case; Spark resolves names case-insensitively, so they work
on the raw upper-case extracts and on the lower-cased staging tables alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "loan_applications"
BUREAU = "bureau_credits"
PRIOR = "prior_applications"
PAYMENTS = "installment_payments"
RAW_TABLES = (APPLICATIONS, BUREAU, PRIOR, PAYMENTS)


@dataclass(frozen=True)
class LendingTables:
    """Applications (parent) and the three child tables keyed by ``sk_id_curr``."""

    applications: DataFrame
    bureau: DataFrame
    prior: DataFrame
    payments: DataFrame


def table_path(folder: str, name: str) -> str:
    """Location of one raw table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_state(spark: SparkSession, path: str) -> list[int]:
    """Size, number of files and latest change of the files at ``path``; they differ once the table was replaced."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = files.getContentSummary(target)
    return [summary.getLength(), summary.getFileCount(), files.getFileStatus(target).getModificationTime()]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one raw table as a DataFrame (lazy; nothing is read yet)."""
    return spark.read.parquet(table_path(folder, name))


def read_lending_tables(spark: SparkSession, folder: str) -> LendingTables:
    """Open the four raw tables of a data folder."""
    return LendingTables(
        applications=read_table(spark, folder, APPLICATIONS),
        bureau=read_table(spark, folder, BUREAU),
        prior=read_table(spark, folder, PRIOR),
        payments=read_table(spark, folder, PAYMENTS),
    )

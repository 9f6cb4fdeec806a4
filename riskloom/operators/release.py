"""A copy of the risk profile for the public, in which nobody stands out by personal attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.joins import join_dimension, materialize

# From the attribute that stays longest to the one that is hidden first.
PERSONAL = ("age_group", "gender", "education", "family_status", "income_type")
LEAST_GROUP = 10


def public_release(profile: DataFrame, personal: Sequence[str] = PERSONAL, least: int = LEAST_GROUP) -> DataFrame:
    """Applicants without their key, with as many personal attributes as ``least`` or more of them share.

    Applicants who share all attributes are released first.  Each further round hides one more attribute and releases
    whoever now has enough company among those left; fewer than ``least`` are withheld in the end.  Amounts are means
    over the applicants released together.  The rounds run over counts per combination of attributes, which
    always go as a whole.
    """
    cells = materialize(profile.groupBy(*personal).agg(F.count(F.lit(1)).alias("n")).withColumn("hidden", F.lit(None).cast("int")))
    for hidden in range(len(personal) + 1):
        left = F.when(F.col("hidden").isNull(), F.col("n")).otherwise(0)
        company = F.sum(left).over(Window.partitionBy(*personal[:len(personal) - hidden]))
        cells = cells.withColumn("company", company).withColumn(
            "hidden", F.when(F.col("hidden").isNull() & (F.col("company") >= least), hidden).otherwise(F.col("hidden"))).drop("company")
    rounds = cells.where("hidden IS NOT NULL").select(*personal, F.col("hidden").alias("hidden_columns"))
    released = join_dimension(profile.select(*personal, "defaulted", "risk_tier", "loan_amount", "annual_income"), rounds, personal, how="inner")
    shown = [F.when(F.col("hidden_columns") < len(personal) - i, F.col(c)).alias(c) for i, c in enumerate(personal)]
    released = released.select(*shown, "hidden_columns", "defaulted", "risk_tier", "loan_amount", "annual_income")
    group = [*personal, "hidden_columns"]
    means = released.groupBy(*group).agg(F.avg("loan_amount").alias("loan_amount"), F.avg("annual_income").alias("annual_income"))
    return join_dimension(released.drop("loan_amount", "annual_income"), means, group, how="inner")

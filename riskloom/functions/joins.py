"""Join helpers that keep skewed keys off a single task.

Dimension tables (segment rates, bucket bounds, scenario grids) are joined to
per-applicant rows whose join key is heavily skewed: one income segment can
hold half of all applicants.  A shuffle join would send that half to one
task, so the small side is broadcast -- but only after its row count has been
checked.  Beyond the limit the big side is salted over several tasks and the
small side replicated once per salt.

The small side is materialized once with a reliable checkpoint (in the
session's checkpoint folder) before it is counted, so the count and the join
both read the written rows instead of recomputing the aggregate behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_folder

# Largest dimension table broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# Salts used when the dimension table is too large to broadcast.
DEFAULT_SALTS = 32


def join_dimension(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                   null_safe: bool = True, salt_by: Column | None = None,
                   max_rows: int = BROADCAST_ROW_LIMIT, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join a per-row table to a keyed dimension table without a skewed shuffle.

    ``small`` must hold one row per key.  Keys are matched NULL-safe by
    default, so a NULL segment finds its own row.  ``salt_by`` is a
    deterministic column of ``big`` used to spread rows when salting; it
    defaults to a hash of all of ``big``'s columns.
    """
    renamed = materialize(small.select([F.col(k).alias(f"__dim_{k}") for k in keys]
                                       + [c for c in small.columns if c not in keys]))
    small_rows = renamed.count()
    if small_rows <= max_rows:
        right = F.broadcast(renamed)
        cond = _key_condition(big, right, keys, null_safe)
        out = big.join(right, cond, how)
    else:
        spread = salt_by if salt_by is not None else F.xxhash64(*[F.col(c) for c in big.columns])
        left = big.withColumn("__salt", F.pmod(spread, F.lit(salts)))
        right = renamed.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = _key_condition(left, right, keys, null_safe) & (left["__salt"] == right["__salt"])
        out = left.join(right, cond, how).drop(left["__salt"]).drop(right["__salt"])
    return out.drop(*[f"__dim_{k}" for k in keys])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder, by default below the session's work folder; return the written copy."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"__dim_{k}"]) if null_safe else left[k] == right[f"__dim_{k}"]
        cond = term if cond is None else cond & term
    return cond

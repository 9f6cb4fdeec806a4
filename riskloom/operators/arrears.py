"""What was due, what was paid and how credits move between states of delinquency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import pct, rnd
from riskloom.functions.sqltext import PCT, R

# Amounts are added up as decimals, so a sum doesn't depend on the order of its rows.
_MONEY = "decimal(28,6)"


def installment_gaps(payments: DataFrame) -> DataFrame:
    """One row for each installment with its amounts ``due`` and ``paid`` and the ``gap`` that was never paid.

    Wholly equal rows count once; the other rows of an installment are parts of its payment.  Paying
    too much on one installment leaves its gap at 0 and covers no other.
    """
    amounts = {c: F.coalesce(F.col(c), F.lit(0.0)).cast(_MONEY) for c in ("amt_instalment", "amt_payment")}
    parts = payments.dropDuplicates().withColumns(amounts)
    settled = parts.groupBy("sk_id_curr", "sk_id_prev", "num_instalment_number", "days_instalment").agg(
        F.max("amt_instalment").alias("due"), F.sum("amt_payment").alias("paid"))
    return settled.withColumn("gap", F.greatest(rnd(F.col("due") - F.col("paid"), 2), F.lit(0.0)).cast(_MONEY))


def payment_shortfall(payments: DataFrame) -> DataFrame:
    """Installments, those underpaid, and the amounts due, paid and never paid, for every applicant with payment rows."""
    return installment_gaps(payments).groupBy(F.col("sk_id_curr").cast("bigint").alias("sk_id_curr")).agg(
        F.count(F.lit(1)).alias("installments"), F.count_if(F.col("gap") > 0).alias("underpaid_installments"),
        F.sum("due").cast("double").alias("amount_due"), F.sum("paid").cast("double").alias("amount_paid"),
        F.sum("gap").cast("double").alias("shortfall"))


# Checkpoints: every 30 days from day -1800 to day -30, numbered from 1.
STEP = 30
CHECKPOINTS = 60
_BEFORE_FIRST = -(CHECKPOINTS + 1) * STEP
# Upper limits of the days overdue in each state.
STATES = ((30, "1-30"), (60, "31-60"), (90, "61-90"))
WORST = "Over 90"


def _state(overdue: Column) -> Column:
    label = F.when(overdue.isNull(), "Current")
    for limit, name in STATES:
        label = label.when(overdue <= limit, name)
    return label.otherwise(WORST)


def credit_states(payments: DataFrame) -> DataFrame:
    """The delinquency state of every credit at each checkpoint at which it is running (``checkpoint``, ``state``).

    A row is open from its due day until it is paid.  Of rows that are unpaid up to the same checkpoint only
    the earliest due one matters, so each credit shrinks to at most one row for each checkpoint before it is
    followed through time.
    """
    due, paid = F.col("days_instalment"), F.col("days_entry_payment")
    # the last checkpoint before the day of payment
    until = F.coalesce(F.ceil((paid - _BEFORE_FIRST) / STEP) - 1, F.lit(CHECKPOINTS))
    until = F.least(F.greatest(until, F.lit(0)), F.lit(CHECKPOINTS)).cast("int")
    ends = payments.where(due.isNotNull()).groupBy("sk_id_prev", until.alias("until")).agg(F.min(due).alias("due"), F.max(due).alias("last_due"))
    credit = Window.partitionBy("sk_id_prev")
    later = credit.orderBy(F.desc("until"))
    spans = ends.select(
        "sk_id_prev", "until", F.min("due").over(later.rowsBetween(Window.unboundedPreceding, 0)).alias("earliest"),
        F.coalesce(F.lead("until").over(later), F.lit(0)).alias("after"), F.lag("until").over(later).isNull().alias("latest"),
        F.min("due").over(credit).alias("first_due"), F.max("last_due").over(credit).alias("last_due"))
    # after the last payment nothing is open any more
    upto = F.when(F.col("latest"), CHECKPOINTS).otherwise(F.col("until"))
    steps = F.when(F.col("after") < upto, F.sequence(F.col("after") + 1, upto))
    day = F.col("checkpoint") * STEP + _BEFORE_FIRST
    open_since = F.when((F.col("checkpoint") <= F.col("until")) & (F.col("earliest") < day), F.col("earliest"))
    return (spans.withColumn("checkpoint", F.explode(steps)).withColumn("open_since", open_since)
            .where((F.col("first_due") <= day) & (F.col("open_since").isNotNull() | (F.col("last_due") >= day)))
            .select("sk_id_prev", "checkpoint", _state(day - F.col("open_since")).alias("state")))


def delinquency_roll_rates(payments: DataFrame) -> DataFrame:
    """How often credits go from one state to another within a checkpoint's 30 days, and the share of all that left the first.

    A credit that no longer runs at the next checkpoint is ``Repaid`` there.
    """
    order = Window.partitionBy("sk_id_prev").orderBy("checkpoint")
    follows = F.lead("checkpoint").over(order) == F.col("checkpoint") + 1
    moves = (credit_states(payments)
             .select("checkpoint", F.col("state").alias("from_state"),
                     F.when(follows, F.lead("state").over(order)).otherwise("Repaid").alias("to_state"))
             .where(F.col("checkpoint") < CHECKPOINTS).groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions")))
    every = F.sum("transitions").over(Window.partitionBy("from_state"))
    return moves.select("from_state", "to_state", "transitions", pct("transitions", every).alias("share_pct"))


PAYMENT_SHORTFALL_SQL = f"""
WITH parts AS (SELECT DISTINCT * FROM installment_payments),
settled AS (SELECT SK_ID_CURR, max(coalesce(AMT_INSTALMENT, 0)) AS due, sum(coalesce(AMT_PAYMENT, 0)) AS paid
            FROM parts GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT),
gaps AS (SELECT *, greatest({R('due - paid', 2)}, 0) AS gap FROM settled)
SELECT SK_ID_CURR::BIGINT AS sk_id_curr, count(*)::BIGINT AS installments,
       count(*) FILTER (WHERE gap > 0)::BIGINT AS underpaid_installments, sum(due)::DOUBLE AS amount_due,
       sum(paid)::DOUBLE AS amount_paid, sum(gap)::DOUBLE AS shortfall
FROM gaps GROUP BY SK_ID_CURR"""

DELINQUENCY_ROLL_RATES_SQL = f"""
WITH days AS (SELECT unnest(range({_BEFORE_FIRST + STEP}, 0, {STEP})) AS t),
at_day AS (
  SELECT SK_ID_PREV, t, bool_or(DAYS_INSTALMENT <= t) AS started, bool_or(DAYS_INSTALMENT >= t) AS goes_on,
         min(DAYS_INSTALMENT) FILTER (WHERE DAYS_INSTALMENT < t AND (DAYS_ENTRY_PAYMENT IS NULL OR DAYS_ENTRY_PAYMENT > t)) AS since
  FROM installment_payments, days WHERE DAYS_INSTALMENT IS NOT NULL GROUP BY SK_ID_PREV, t),
states AS (
  SELECT SK_ID_PREV, t, CASE WHEN since IS NULL THEN 'Current' WHEN t - since <= 30 THEN '1-30' WHEN t - since <= 60 THEN '31-60'
                             WHEN t - since <= 90 THEN '61-90' ELSE 'Over 90' END AS state
  FROM at_day WHERE started AND (goes_on OR since IS NOT NULL)),
moves AS (
  SELECT a.state AS from_state, coalesce(b.state, 'Repaid') AS to_state, count(*) AS transitions
  FROM states a LEFT JOIN states b ON a.SK_ID_PREV = b.SK_ID_PREV AND b.t = a.t + {STEP} WHERE a.t < -{STEP} GROUP BY ALL)
SELECT from_state, to_state, transitions::BIGINT AS transitions,
       {PCT('transitions', 'sum(transitions) OVER (PARTITION BY from_state)')} AS share_pct FROM moves"""

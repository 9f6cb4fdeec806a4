"""URL filtering by explicit rules and, where none fits, by the reputation of the host.

Reputation is learned from pages whose outcome is known.  Such pages are few for most hosts,
so a host's share of good pages is shrunk towards that of its registered domain, the domain's
towards its suffix (``org``) and the suffix's towards all pages.  At each step the parent's
share is the mean of a beta prior whose strength is estimated from how widely the children
really differ.  A host is blocked when even the upper bound of its posterior share is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

BLOCK_BELOW = 0.5
DEVIATIONS = 1.64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters and the path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (size, rule, verdict), or null; of equally long ones the later in the alphabet."""
    fits = [F.when(F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def _with_prior(children: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    return children.join(parents.select(parent, F.col("mean").alias("prior")), parent)


def _shrunk(children: DataFrame) -> DataFrame:
    """Posterior of each child under a beta prior around ``prior``, its parent's mean."""
    spread = F.col("prior") * (1 - F.col("prior"))
    excess, pairs = children.agg(
        F.sum(F.pow(F.col("good") - F.col("known") * F.col("prior"), 2) - F.col("known") * spread),
        F.sum(F.col("known") * (F.col("known") - 1) * spread)).first()
    likeness = min(max((excess or 0) / pairs if pairs else 0.5, 0.001), 0.999)
    strength = 1 / likeness - 1
    total = F.col("known") + strength
    mean = (F.col("good") + strength * F.col("prior")) / total
    return children.withColumns({"mean": mean, "deviation": F.sqrt(mean * (1 - mean) / (total + 1))}).drop("prior")


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of good pages for every host.

    ``pages`` has ``host`` and ``good`` (true, false or null for an unknown outcome).  Returns
    ``host``, ``known`` (pages with an outcome), ``good``, ``mean`` and ``deviation``.  The
    registered domain is the last two labels of a host.  With no outcome at all every mean is 0.5.
    """
    counts = (F.count("good").alias("known"), F.count(F.when(F.col("good"), 1)).alias("good"))
    hosts = (pages.groupBy("host").agg(*counts)
             .withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1)))
    hosts = Scratch(pages.sparkSession, "host-reputation").save(hosts, "hosts")
    sums = (F.sum("known").alias("known"), F.sum("good").alias("good"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    known, good = hosts.agg(*sums).first()
    suffixes = _shrunk(domains.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(((good or 0) + 1) / ((known or 0) + 2))))
    domains = _shrunk(_with_prior(domains, suffixes, "suffix"))
    return _shrunk(_with_prior(hosts, domains, "domain")).select("host", "known", "good", "mean", "deviation")


def judge(pages: DataFrame, rules: Sequence[Rule], block_below: float = BLOCK_BELOW, deviations: float = DEVIATIONS) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    Pages that a rule decides are the known outcomes from which hosts get their reputation;
    it decides the others.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, ``reputation`` (posterior mean) and ``upper_bound``.  Nulls and repeated rows are
    judged like any others; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    hosts = host_reputation(ruled.select("host", (F.col("found.verdict") == "allow").alias("good")))
    bound = F.least(F.lit(1.0), F.col("mean") + deviations * F.col("deviation"))
    return ruled.join(hosts.select("host", "mean", bound.alias("upper_bound")), "host").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("upper_bound") < block_below, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("reputation"), "upper_bound")

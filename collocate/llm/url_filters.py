"""Allow or block web pages by url rules, and by trust that spreads over links between hosts.

A rule names a host and the start of a path.  It fits pages of that host and of all its subdomains
whose path starts with its own; the longest rule that fits decides.

Pages without a rule are judged by their host.  Hosts with allowed pages are seeds of trust, hosts
with blocked pages seeds of distrust, each by its share of such pages.  Trust follows links (a good
host links to good hosts) and distrust runs against them (a host that links to bad ones is suspect):
two personalised PageRanks over the same host edges.  A host links where its pages link, and
to the closest host above it in the domain tree, which answers for its subdomains.  A host is
blocked when its distrust exceeds its trust by more than ``threshold``, on a scale where 1 is an
unlinked host all of whose pages are blocked.  A host that neither rules nor links reach is allowed.

A url that is NULL or has no ``://`` has an empty host and path; no rule fits it and it is allowed.
NULL html has no links.  Repeated pages each keep a row.  Everything runs on built-in functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.stored import stored
from collocate.operators.joins import join_lookup
from collocate.session import materialize

DAMPING = 0.85
# gains below this no longer matter for a verdict
SMALLEST_GAIN = 0.001
# a host name has at most this many parts
MOST_LABELS = 127
LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^\s/?#"'<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` of a url, both empty where it has no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return pages.withColumns({"host": _lower(part(r"(?s)\A.*?://([^/?#]*)")),
                              "path": part(r"(?s)\A.*?://[^/?#]*([^?#]*)")})


def _with_domains(hosts: DataFrame, most: Column) -> DataFrame:
    """One row per host and domain of up to ``most`` labels that it lies in, itself included."""
    labels = F.split("host", r"\.")
    return (hosts.withColumn("labels", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), most))))
            .withColumn("domain", F.array_join(F.slice(labels, -F.col("labels"), F.col("labels")), ".")))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, copies, rule, verdict)``: each distinct page of ``(page_id, host, path)``
    with the longest of the ``rules`` ``(host, path, verdict)`` that fits, else NULL.  Of equally
    long rules the last in text order decides."""
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    named = rules.select(F.col("host").alias("domain"), F.concat("host", "path").alias("rule"),
                         F.col("path").alias("start"), "verdict")
    distinct = pages.groupBy("page_id", "host", "path").agg(F.count("*").alias("copies"))
    fits = F.when(F.col("path").startswith(F.col("start")), F.struct(F.length("rule").alias("size"), "rule", "verdict"))
    return (join_lookup(_with_domains(distinct, F.lit(most)), named, ["domain"], "left")
            .groupBy("page_id", "host", "path").agg(F.first("copies").alias("copies"), F.max(fits).alias("best"))
            .select("page_id", "host", "path", "copies", "best.rule", "best.verdict"))


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Distinct ``(source, target)`` between different ``hosts``: links in ``(host, html)``, and from each
    host to the closest one above it."""
    links = (pages.select(F.col("host").alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
             .withColumn("target", _lower(F.col("target"))))
    names = hosts.select(F.col("host").alias("target"))
    above = (join_lookup(_with_domains(hosts.select("host"), F.lit(MOST_LABELS)).where("domain != host")
                         .withColumnRenamed("domain", "target"), names, ["target"])
             .groupBy(F.col("host").alias("source")).agg(F.max_by("target", "labels").alias("target")))
    found = links.where("source != target").distinct()
    return join_lookup(found, names, ["target"]).select("source", "target").union(above).distinct()


def spread_trust(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds`` of the same columns: what a host starts with plus
    ``damping`` times what it is handed, in equal parts, over its edges.

    Each round moves only the last round's gains, so it ends as soon as these are small."""
    def shares(giver: str, taker: str, trust: str, distrust: str) -> DataFrame:
        degrees = edges.groupBy(F.col(giver).alias("host")).agg((damping / F.count("*")).alias("share"))
        return (join_lookup(edges.select(F.col(giver).alias("host"), F.col(taker).alias("taker")), degrees, ["host"])
                .select("host", "taker", F.expr(trust).alias("trust_share"), F.expr(distrust).alias("distrust_share")))

    flows = materialize(shares("source", "target", "share", "0D").union(shares("target", "source", "0D", "share")))
    gains = materialize(seeds.select("host", "trust", "distrust").where("trust > 0 or distrust > 0"))
    rounds = [gains]
    while (gains.agg(F.max(F.greatest("trust", "distrust"))).first()[0] or 0) >= SMALLEST_GAIN:
        handed = join_lookup(flows, gains, ["host"]).groupBy(F.col("taker").alias("host")).agg(
            F.sum(F.col("trust") * F.col("trust_share")).alias("trust"),
            F.sum(F.col("distrust") * F.col("distrust_share")).alias("distrust"))
        gains = materialize(handed.where("trust > 0 or distrust > 0"))
        rounds.append(gains)
    return reduce(DataFrame.union, rounds).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page of ``(page_id, url, html)``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``)."""
    addressed = with_address(pages.select("page_id", "url", "html"))
    judged = stored(apply_rules(addressed.select("page_id", "host", "path"), rules), "ruled-pages")
    part = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("copies")).otherwise(0)) / F.sum("copies")
    hosts = materialize(judged.where("host != ''").groupBy("host").agg(part("allow").alias("trust"),
                                                                      part("block").alias("distrust")))
    scores = spread_trust(hosts, materialize(host_edges(addressed.select("host", "html"), hosts)))
    blocked = scores.where(F.col("distrust") - F.col("trust") > threshold).select("host", F.lit("block").alias("by_host"))
    return (join_lookup(judged, blocked, ["host"], "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict")))

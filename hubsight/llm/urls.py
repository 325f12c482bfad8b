"""URL filter: listed rules first, then a tree of path templates per host.

The rules decide the urls they fit, and those verdicts serve as labels for
the rest.  Each host's paths form a tree of segments.  Where a branching
point has many different segments they are ids or titles, and all of them
become one wildcard.  Branches whose share of blocked urls doesn't differ
from their parent's by more than chance are merged with it; the others keep a
share of their own, smoothed towards the parent's.  A url without a rule is
blocked if the share of its template passes a half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubsight.llm.columns import others
from hubsight.session import stored

RESULT_COLUMNS = ["host", "path", "rule", "verdict", "template", "blocked_share"]
#: Path segments in a template; what lies deeper belongs to the template of its first segments.
DEPTH = 3


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, ASCII letters in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits ``host`` and ``path``, else null."""
    found = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found.append(F.when(own & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _templates(paths: DataFrame, most_branches: int) -> DataFrame:
    """Add ``t1``.. to ``(host, s1..)``: each segment, or ``*`` where too many differ at its branching point."""
    for level in range(1, DEPTH + 1):
        above = ["host", *[f"t{i}" for i in range(1, level)]]
        wide = (paths.filter(F.col(f"s{level}").isNotNull()).groupBy(*above)
                .agg(F.approx_count_distinct(f"s{level}").alias("branches"))
                .filter(F.col("branches") > most_branches).select(*above, F.lit("*").alias("wildcard")))
        # Missing segments can only be followed by missing ones, so an empty text may stand for them.
        paths = (paths.join(wide, above, "left")
                 .withColumn(f"t{level}", F.when(F.col(f"s{level}").isNull(), "").otherwise(F.coalesce("wildcard", f"s{level}")))
                 .drop("wildcard"))
    return paths


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url",
               most_branches: int = 20, smoothing: float = 5.0, chance: float = 2.0) -> DataFrame:
    """Every row with ``RESULT_COLUMNS``.

    A rule ``host/path`` fits the host and its subdomains if the url's path
    starts with the rule's; the longest decides.  Other urls are judged by
    ``blocked_share``, the smoothed share of blocked urls of their template.
    ``smoothing`` counts as so many urls with the parent's share, and a branch
    stands on its own if its share lies ``chance`` standard errors off.  A
    null url, or one without ``://``, has an empty host and path and is judged
    like others.  Input columns named like a result give way to it.
    """
    url = F.col(f"`{url_col}`")
    rows = pages.select(F.struct(*others(pages, RESULT_COLUMNS)).alias("input"),
                        url_host(url).alias("host"), url_path(url).alias("path"))
    block = [rule for verdict, rule in rules if verdict == "block"]
    segments = F.array_remove(F.split("path", "/"), "")
    rows = (rows.withColumn("rule", matching_rule(rules)).withColumn("segments", segments)
            .select("*", *[F.get("segments", F.lit(i)).alias(f"s{i + 1}") for i in range(DEPTH)]).drop("segments"))
    own = [f"s{i}" for i in range(1, DEPTH + 1)]
    labelled = rows.groupBy("host", *own).agg(
        F.count("rule").alias("n"), F.count(F.when(F.col("rule").isin(block), 1)).alias("blocked"))
    tree = stored(_templates(labelled, most_branches), "url_tree")

    total = tree.agg(F.sum("n"), F.sum("blocked")).first()
    everywhere = (total[1] or 0) / total[0] if total[0] else 0.0
    levels = ["host", *[f"t{i}" for i in range(1, DEPTH + 1)]]
    shares = tree.select(*levels).distinct().withColumn("share", F.lit(float(everywhere)))
    for level in range(1, len(levels) + 1):
        counts = tree.groupBy(*levels[:level]).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.col("n"))
        differs = (F.col("n") > 0) & (F.abs(F.try_divide("blocked", "n") - F.col("share")) > chance * error)
        smoothed = (F.col("blocked") + smoothing * F.col("share")) / (F.col("n") + smoothing)
        shares = (shares.join(counts, levels[:level])
                  .withColumn("share", F.when(differs, smoothed).otherwise(F.col("share"))).drop("n", "blocked"))
    found = (tree.join(shares, levels)
             .select(F.col("host").alias("at"), *[F.coalesce(s, F.lit("")).alias(f"at_{s}") for s in own], "share",
                     F.concat("host", *[F.when(F.col(t) != "", F.concat(F.lit("/"), t)).otherwise("") for t in levels[1:]])
                     .alias("template")))
    same = F.col("host") == F.col("at")
    for s in own:
        same = same & (F.coalesce(s, F.lit("")) == F.col(f"at_{s}"))
    verdict = F.when(F.coalesce(F.col("rule").isin(block), F.col("share") > 0.5), "block").otherwise("allow")
    return rows.join(found, same).select("input.*", "host", "path", "rule", verdict.alias("verdict"), "template",
                                         F.col("share").alias("blocked_share"))

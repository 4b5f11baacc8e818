"""Allow and block rules for URLs, found by a sorted sweep.

A rule names a host and the start of a path; it fits that host and all its
subdomains.  With the host's labels reversed, everything below a rule is one
interval of the sorted keys ``host part, path``: a URL has one key for each
part of its host that has rules, such as ``org`` and ``org.example``.  Sorted
together, each URL follows the last rule that opened before it.  That rule
carries the stack of all rules open at its place, and of those the URL's path is
still in, the innermost fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.llm.text import ascii_lower
from shiftframe.session import materialize

#: URLs of one host part that are swept together; a host with more is swept in several parts.
URLS_PER_SWEEP = 2048


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per rule host and path: the rules of that host that are open there, outermost first.

    ``rules`` has host, path and action; of two rules for one place ``block`` wins.
    Rules with a null host, path or action are void.
    """
    valid = (rules.select(ascii_lower(F.col("host")).alias("host"), "path", "action").dropna()
             .groupBy("host", "path").agg(F.max("action").alias("action"))
             .select(reversed_host(F.col("host")).alias("part"), "path",
                     F.struct(F.length("path").alias("length"), F.concat("host", "path").alias("rule"), "path", "action").alias("opened")))
    # A rule can only lie within rules whose paths have one of the lengths its host has.
    lengths = valid.select("part", F.length("path").alias("length")).distinct()
    starts = (valid.select("part", "path").join(lengths, "part").filter(F.length("path") >= F.col("length"))
              .select("part", F.col("path").alias("within"), F.expr("substring(path, 1, length)").alias("path")))
    return (starts.join(valid, ["part", "path"]).groupBy("part", F.col("within").alias("path"))
            .agg(F.array_sort(F.collect_list("opened")).alias("stack")))


def longest_rules(urls: DataFrame, rules: DataFrame, urls_per_sweep: int = URLS_PER_SWEEP) -> DataFrame:
    """Host, path, rule and action of each distinct URL that a rule fits.

    ``urls`` has host and path without nulls.  The longest rule wins, counted over
    host and path; at equal lengths the one with the longer host.
    """
    stacks = materialize(rule_stacks(rules))
    parts = stacks.groupBy("part").agg(F.count(F.lit(1)).alias("rules"))
    deepest = parts.agg(F.max(F.size(F.split("part", r"\.", -1)))).first()[0] or 0
    labels = F.reverse(F.split("host", r"\.", -1))
    keys = urls.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.least(F.size(labels), F.lit(deepest)), F.lit(1))),
        lambda k: F.array_join(F.slice(labels, F.lit(1), k), "."))).alias("part"))
    # URLs of a busy host are dealt out; each share is swept along with the host's rules.
    shares = materialize(keys.groupBy("part").agg(F.count(F.lit(1)).alias("urls")).join(parts, "part")
                         .select("part", F.ceil(F.col("urls") / F.greatest("rules", F.lit(urls_per_sweep))).alias("shares")))
    opened = (stacks.join(shares, "part")
              .select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), "path",
                      F.lit(None).cast("string").alias("host"), "stack"))
    asked = keys.join(shares, "part").select(
        "part", F.pmod(F.xxhash64("host", "path"), F.col("shares")).alias("share"), "path", "host",
        F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    in_order = (Window.partitionBy("part", "share").orderBy("path", F.col("host").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = opened.unionByName(asked).withColumn("open", F.last("stack", ignorenulls=True).over(in_order))
    fitting = F.try_element_at(F.filter("open", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(-1))
    best = (swept.filter("host IS NOT NULL").select("host", "path", fitting.alias("r")).filter("r IS NOT NULL")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("r.rule").alias("length"), (-F.col("r.length")).alias("host_length"),
                                F.col("r.rule").alias("rule"), F.col("r.action").alias("action"))).alias("r")))
    return best.select("host", "path", "r.rule", "r.action")


def judge(pages: DataFrame, rules: DataFrame, keep: list[str] = ("page_id",), default: str = "allow",
          urls_per_sweep: int = URLS_PER_SWEEP) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's ``url``.

    Returns the columns ``keep`` with ``host``, ``path``, ``rule`` (host and path of
    the longest rule that fits, else null) and ``verdict`` (its action, else
    ``default``).  One row per row of ``pages``, repeated ones too; a null url or one
    without ``://`` has an empty host and path.  Other columns are not read, so
    their names can't clash.
    """
    parsed = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                          host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = materialize(parsed.select("host", "path").distinct())
    return (parsed.join(longest_rules(urls, rules, urls_per_sweep), ["host", "path"], "left")
            .select("row.*", "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict")))

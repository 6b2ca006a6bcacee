"""URL filters: fixed host rules, and path templates judged by the quality of pages behind them.

The paths of each host form a tree of segments. Where a node has many different children for the number of
paths below it, the segment is variable (an id, a slug) and becomes a wildcard; other segments are kept. That gives
path templates such as ``/en/*``. Only different paths count, so crawling a page again changes no template.

Sibling templates are merged into one branch if their shares of good pages are alike: none differs significantly
from their parent's, or all lie significantly above or below it. A branch is rejected when its purity, the share
of good pages smoothed toward that of all pages, is well below the purity of all pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A variable segment has at least so many values, none with more than one in so many of its node's paths.
MIN_CHILDREN = 8
#: Labelled pages that the smoothing of a purity counts for.
PRIOR_PAGES = 10.0
#: Standard errors beyond which a share of good pages differs from another.
SIGNIFICANT = 3.0
#: Facts about a group with more than a thousandth of all rows are sent to every task: at most a thousand.
HOT_PARTS = 1000


@dataclass(frozen=True)
class HostRule:
    """Applies to a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path. Both are empty if there is no ``://`` or the url is null."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[HostRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``text`` and ``allow``; null if none does."""
    found = F.lit(None).cast("struct<text:string,allow:boolean>")
    for rule in sorted(rules, key=lambda rule: (len(rule.text), rule.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.text).alias("text"), F.lit(rule.allow).alias("allow"))
        found = F.when(fits, own).otherwise(found)
    return found


def with_facts(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to ``facts``, which has one row per key and its number of ``paths`` in ``rows``.

    Rows of groups too large for one task stay where they are.
    """
    total = facts.agg(F.sum("paths")).first()[0] or 0
    hot = F.broadcast(facts.where(F.col("paths") * HOT_PARTS > total))
    rest = rows.join(hot.select(keys), keys, "left_anti").join(facts, keys)
    return rows.join(hot, keys).unionByName(rest).drop("paths")


def path_templates(pages: DataFrame) -> DataFrame:
    """(``host``, ``path``, ``template``) for each distinct host and path of ``pages``.

    The tree is built level by level, down to the last segment of the longest path. A node with fewer than
    ``MIN_CHILDREN`` paths has no variable segment further down, so its paths are finished at once.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = pages.select("host", "path").distinct()
    rows = checkpointed(rows.withColumn("segments", segments).withColumn("template", F.lit("")))
    columns = ["host", "path", "template"]
    done = rows.where(F.size("segments") == 0).select(columns)
    rows, level = rows.where(F.size("segments") > 0), 0
    while not rows.isEmpty():
        here = rows.withColumn("child", F.get("segments", F.lit(level)))
        children = checkpointed(here.groupBy("host", "template", "child").agg(F.count("*").alias("paths")))
        nodes = children.groupBy("host", "template").agg(
            F.count("*").alias("children"), F.sum("paths").alias("below")
        )
        many = (F.col("children") >= MIN_CHILDREN) & (F.col("children") * F.col("children") >= F.col("below"))
        children = children.join(nodes, ["host", "template"]).select(
            "host",
            "template",
            "child",
            "paths",
            (many & (F.col("paths") * MIN_CHILDREN <= F.col("below"))).alias("variable"),
            (F.col("below") < MIN_CHILDREN).alias("small"),
        )
        rest = F.array_join(F.slice("segments", level + 1, F.size("segments")), "/")
        part = F.when(F.col("variable"), "*").when(F.col("small"), rest).otherwise(F.col("child"))
        level += 1
        rows = checkpointed(
            with_facts(here, checkpointed(children), ["host", "template", "child"]).select(
                "host",
                "path",
                "segments",
                F.concat("template", F.lit("/"), part).alias("template"),
                (F.col("small") | (F.size("segments") <= level)).alias("finished"),
            )
        )
        done = done.unionByName(rows.where("finished").select(columns))
        rows = rows.where("not finished").drop("finished")
    return done


def judged_templates(templates: DataFrame, labels: DataFrame, min_share: float = 0.75) -> DataFrame:
    """(``host``, ``template``, ``paths``, ``branch``, ``purity``, ``good``) of every template.

    ``labels`` has ``host``, ``path`` and ``good`` (0 or 1). A ``branch`` is named by the first of its templates.
    Branches without labels have the purity of all pages.
    """
    known = labels.groupBy("host", "path").agg(F.count("good").alias("n"), F.sum("good").alias("good"))
    counted = (
        templates.join(known, ["host", "path"], "left")
        .groupBy("host", "template")
        .agg(
            F.count("*").alias("paths"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        )
        .withColumn("parent", F.regexp_replace("template", r"/[^/]*$", ""))
    )
    counted = checkpointed(counted)
    total = counted.agg(F.sum("good"), F.sum("n")).first()
    overall = ((total[0] or 0) + 1.0) / ((total[1] or 0) + 1.0)
    parents = counted.groupBy("host", "parent").agg(
        ((F.sum("good") + PRIOR_PAGES * overall) / (F.sum("n") + PRIOR_PAGES)).alias("mean")
    )
    mean = F.col("mean")
    more = F.col("good") - F.col("n") * mean  # good pages beyond those expected, with one page of tolerance
    differs = F.abs(more) > 1 + SIGNIFICANT * F.sqrt(F.col("n") * F.greatest(mean * (1 - mean), F.lit(0.0)))
    siblings = counted.join(parents, ["host", "parent"]).withColumn(
        "side", F.when(differs, F.signum(more)).otherwise(0.0).cast("int")
    )
    branches = siblings.groupBy("host", "parent", "side").agg(
        F.min("template").alias("branch"),
        ((F.sum("good") + PRIOR_PAGES * overall) / (F.sum("n") + PRIOR_PAGES)).alias("purity"),
    )
    good = F.col("purity") >= min_share * overall
    judged = siblings.join(branches, ["host", "parent", "side"])
    return judged.select("host", "template", "paths", "branch", "purity", good.alias("good"))


def judge_urls(
    pages: DataFrame, rules: list[HostRule], labels: DataFrame, min_share: float = 0.75
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``branch`` and ``purity``.

    The longest fitting rule decides; where none fits, the page's branch does: it is blocked if its purity is
    below ``min_share`` of the purity of all pages. ``labels`` has a ``url`` and whether the page behind it is
    ``good`` (0 or 1). Urls without a host form a host of their own; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    templates = checkpointed(path_templates(parts))
    known = labels.where("good is not null").select(host.alias("host"), path.alias("path"), "good")
    judged = checkpointed(judged_templates(templates, known, min_share))
    judged = with_facts(templates, judged, ["host", "template"])
    rule = longest_rule(rules, F.col("host"), F.col("path"))
    allow = F.coalesce(F.col("found.allow"), "good")
    return (
        parts.join(judged, ["host", "path"])
        .withColumn("found", rule)
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.text").alias("rule"),
            F.when(allow, "allow").otherwise("block").alias("verdict"),
            "template",
            "branch",
            "purity",
        )
    )

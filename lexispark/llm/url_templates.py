"""Judging URLs by rules, and by the templates of their paths where no rule fits.

Rules name a host and a path, fit the host's subdomains too, and the longest one wins.
They also label the URLs from which the other verdicts are learned:

* Per host, path segments that vary become wildcards: runs of digits and long mixed ids
  at once, other segments where a branch's distinct URLs spread over many different ones.
* Templates of one branch whose labelled shares of blocked URLs don't differ by more
  than chance are merged and share their labels.
* A template is blocked where its share of blocked labels, smoothed towards the overall
  one, reaches ``MIN_BLOCKED``. One without labels is allowed.

All steps aggregate before they shuffle: a host with a third of all pages is a few rows
by then. Null URLs and those without ``://`` have an empty host and path. Repeated rows
count as labels and are judged each, but don't change which segments vary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.llm.storage import stored, table


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

# A branch varies if its URLs spread as over more equally common words than this.
MANY_WORDS = 20
DEVIATIONS = 2.0
SMOOTHING = 10.0
MIN_BLOCKED = 0.8


def host_and_path(url: Column) -> Column:
    """Struct of the host (A-Z in lower case) and the path up to a query or fragment."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.struct(lower.alias("host"), part(2).alias("path"))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest of a short list of rules that fits, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = lambda r: ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def shape(path: Column) -> Column:
    """The path's segments, with digits and long ids of letters and digits as wildcards."""
    ids = F.regexp_replace(path, r"(?<=/)(?=[^/]*[0-9])(?=[^/]*[A-Za-z])[0-9A-Za-z_-]{12,}(?=[/.]|$)", "{id}")
    return F.split(F.regexp_replace(ids, "[0-9]+", "{n}"), "/")


def _with_wildcards(shapes: DataFrame, level: int) -> DataFrame:
    """Replace the words at one path level of ``template`` where their branch varies."""
    branch = F.concat_ws("/", F.slice("template", 1, level))
    word = F.get("template", F.lit(level))
    shapes = shapes.withColumns({"_branch": branch, "_word": word})
    words = shapes.where("_word is not null").groupBy("host", "_branch", "_word").agg(F.sum("urls").alias("urls"))
    varied = (
        words.groupBy("host", "_branch")
        .agg((F.pow(F.sum("urls"), F.lit(2)) / F.sum(F.col("urls").cast("double") * F.col("urls"))).alias("words"))
        .where(F.col("words") > MANY_WORDS)
        .select("host", "_branch", F.lit(True).alias("_varies"))
    )
    general = F.concat(F.slice("template", 1, level), F.array(F.lit("*")), F.slice("template", level + 2, 1_000_000))
    return (
        shapes.join(varied, ["host", "_branch"], "left")
        .withColumn("template", F.when(F.col("_varies") & F.col("_word").isNotNull(), general).otherwise(F.col("template")))
        .drop("_branch", "_word", "_varies")
    )


def _levels(shapes: DataFrame) -> int:
    """The last path level that enough of a host's shapes reach for its words to vary."""
    deeper = Window.partitionBy("host").orderBy(F.desc("parts"))
    reached = shapes.groupBy("host", F.size("shape").alias("parts")).agg(F.count("*").alias("n"))
    reached = reached.withColumn("n", F.sum("n").over(deeper)).where(F.col("n") > MANY_WORDS)
    return (reached.agg(F.max("parts")).first()[0] or 1) - 1


def path_templates(urls: DataFrame) -> DataFrame:
    """(host, shape, template, verdict) from rows of (host, shape, url, blocked), where url
    tells URLs apart and blocked is 1 or 0 for labelled ones and null for the others."""
    distinct = urls.groupBy("host", "shape", "url").agg(F.count("blocked").alias("labelled"), F.sum("blocked").alias("blocked"))
    shapes = stored(
        distinct.groupBy("host", "shape").agg(
            F.count("*").alias("urls"), F.sum("labelled").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")
        ),
        "url-shapes",
    )
    shapes = shapes.withColumn("template", F.col("shape"))
    for level in range(1, _levels(shapes) + 1):
        shapes = stored(_with_wildcards(shapes, level), "url-shapes")
    overall = shapes.agg(F.try_divide(F.sum("blocked"), F.sum("labelled"))).first()[0] or 0.0

    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    templates = shapes.groupBy("host", "template").agg(*sums)
    templates = templates.withColumn("branch", F.slice("template", 1, F.greatest(F.lit(1), F.size("template") - 1)))
    branches = templates.groupBy("host", "branch").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
    )
    share = F.try_divide("all_blocked", "all_labelled")
    chance = F.sqrt(F.col("labelled") * share * (1 - share))
    alike = (F.col("all_labelled") > 0) & (F.abs(F.col("blocked") - F.col("labelled") * share) <= DEVIATIONS * chance + 1e-9)
    pooled = lambda c: F.when(alike, F.col(f"all_{c}")).otherwise(F.col(c))
    purity = (pooled("blocked") + SMOOTHING * overall) / (pooled("labelled") + SMOOTHING)
    judged = templates.join(branches, ["host", "branch"]).select(
        "host", "template",
        F.when((pooled("labelled") > 0) & (purity >= MIN_BLOCKED), "block").otherwise("allow").alias("verdict"),
    )
    return shapes.select("host", "shape", "template").join(judged, ["host", "template"])


def judge(pages: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with ``judged``: host, path, rule, verdict and, without a rule, template."""
    parts = host_and_path(F.col(url_col))
    split = pages.withColumn("_url", parts)
    host, path = F.col("_url.host"), F.col("_url.path")
    split = split.withColumns({"_rule": fitting_rule(host, path, rules), "_host": host, "_shape": shape(path)})
    blocked = (F.col("_rule.verdict") == "block").cast("int")
    learned = path_templates(
        split.select(
            F.col("_host").alias("host"), F.col("_shape").alias("shape"), F.xxhash64(url_col).alias("url"), blocked.alias("blocked")
        )
    )
    learned = stored(learned, "url-templates").select(
        F.col("host").alias("_host"), F.col("shape").alias("_shape"), F.struct("template", "verdict").alias("_learned")
    )
    # Pages that a rule decides need no template and are not joined.
    open_pages = split.where("_rule is null").join(learned, ["_host", "_shape"], "left")
    closed = split.where("_rule is not null").withColumn("_learned", F.lit(None).cast(learned.schema["_learned"].dataType))
    return open_pages.unionByName(closed).select(
        *[F.col(c) for c in pages.columns],
        F.struct(
            "_url.host", "_url.path", "_rule.rule",
            F.coalesce("_rule.verdict", "_learned.verdict", F.lit("allow")).alias("verdict"),
            F.array_join("_learned.template", "/").alias("template"),
        ).alias("judged"),
    )


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) for every row of ``pages``."""
    return judge(table(spark, base_dir, "pages").select("page_id", "url")).select("page_id", "judged.*")

"""URL filter: host and path rules first, gradient-boosted trees on lexical features for the rest.

The trees see only the URL: its length, depth, digit ratio, character
entropy, parameter count and how labelled URLs under the same host suffixes
were judged. All features are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendpulse.llm.common import stored, table


class Rule(NamedTuple):
    """``site`` is a host and a path prefix, such as ``example.com/en/``; it also covers all subdomains."""

    site: str
    verdict: str


#: Site rules of the crawl.
CRAWL_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "last_rate", "last_seen", "site_rate", "site_seen"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.substr(url, found + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as (site, verdict), or null."""

    def fits(rule: Rule) -> Column:
        site, slash, prefix = rule.site.partition("/")
        host = (F.col("host") == site) | F.col("host").endswith(f".{site}")
        return F.when(host & F.col("path").startswith(slash + prefix), F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict")))

    return F.coalesce(*map(fits, sorted(rules, key=lambda r: -len(r.site))))


def _lexical(urls: DataFrame) -> DataFrame:
    """Features of the URL text alone; letters count in either case, and all other signs as one."""
    url = F.lower(F.coalesce("url", F.lit("")))
    signs = F.array(*map(F.lit, ascii_lowercase + digits))
    counts = F.transform(signs, lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    total = F.greatest(F.length(url), F.lit(1))
    known = F.aggregate("signs", F.lit(0), lambda a, n: a + n)
    part = lambda n: F.when(n > 0, -n / total * F.log2(n / total)).otherwise(0.0)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumn("signs", counts).withColumns(
        {
            "length": F.length(url),
            "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
            "digit_ratio": F.aggregate(F.slice("signs", 27, 10), F.lit(0), lambda a, n: a + n) / total,
            "entropy": F.aggregate("signs", F.lit(0.0), lambda a, n: a + part(n)) + part(F.length(url) - known),
            "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
            "host_labels": F.size(F.split("host", r"\.")),
            "last": F.substring_index("host", ".", -1),
            "site": F.substring_index("host", ".", -2),
        }
    ).drop("signs")


def _suffix_rates(labelled: DataFrame, suffix: str) -> DataFrame:
    """How often labelled URLs under each host suffix were good, drawn towards one half, and how many there are."""
    return labelled.groupBy(suffix).agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias(f"{suffix}_rate"), F.log1p(F.count("*").cast("double")).alias(f"{suffix}_seen")
    )


def learned_verdicts(urls: DataFrame, labelled: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Add ``score``, the trees' estimate that a URL is good, to ``urls``.

    Both tables have ``url``, ``host`` and ``path``; ``labelled`` also has
    ``label`` (1 good, 0 bad). One half of the labelled URLs, by hash, gives the
    suffix statistics; the trees learn from the other half, at most
    ``sample_rows`` of it, so that no URL is judged by its own label. Without
    both labels on that half there is nothing to learn, and the score is the
    mean label, or one half without any.
    """
    labelled = stored(_lexical(labelled.select("url", "host", "path", "label")).withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2))), "labelled_urls")
    counted = labelled.where("half = 0")
    rates = {suffix: _suffix_rates(counted, suffix) for suffix in ("last", "site")}

    def described(frame: DataFrame) -> DataFrame:
        for suffix, rate in rates.items():
            frame = frame.join(rate, suffix, "left").fillna({f"{suffix}_rate": 0.5, f"{suffix}_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(frame)

    sample = labelled.where("half = 1").orderBy(F.xxhash64("url", F.lit(1)), "url").limit(sample_rows)
    seen = sample.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    urls = _lexical(urls)
    if seen[0] == seen[1]:
        return urls.withColumn("score", F.lit(0.5 if seen[2] is None else float(seen[2])))
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=4, stepSize=0.3, seed=7)
    model = trees.fit(described(sample).select("features", F.col("label").cast("double")))
    return model.transform(described(urls)).withColumn("score", vector_to_array("probability")[1])


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = CRAWL_RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest rule that fits decides. Other URLs are allowed if the trees
    score them at least one half. ``labelled`` (``url``, ``label``) teaches the
    trees; by default these are the URLs that the rules decide. Null URLs and
    those without ``://`` have an empty host and path and are judged like others.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", matching_rule(rules))
    if labelled is None:
        labelled = judged.where("found is not null").withColumn("label", (F.col("found.verdict") == "allow").cast("int"))
    else:
        labelled = labelled.select("url", host.alias("host"), path.alias("path"), "label")
    scored = learned_verdicts(judged, labelled)
    learned = F.when(F.col("score") >= 0.5, "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", F.col("found.site").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(table(spark, data_dir, "pages"))

"""URL filter: explicit rules first, then the reputation of the host.

Labelled page outcomes are summed per host, registered domain and suffix.  Each
level's rate is shrunk toward the level above, and a host is blocked when even
the lower bound of its posterior rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.common import ascii_lower, read_table, stored
from spokeflow.llm.shrinkage import lower_bound, prior_strength, shrunk

# (verdict, host, path prefix); a rule covers its host and all subdomains.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
MAX_BAD_RATE = 0.5
# Labels below a country's domain under which names are registered, as in co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gob", "gov", "govt", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")


def url_host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_levels(host: Column) -> dict[str, Column]:
    """The host without user name and port, its registered domain and its suffix.

    An IP address has no parent and stands for all three.
    """
    site = F.regexp_replace(host, r"^.*@|(?::\d*|\.)$", "")
    address = site.rlike(r"^(?:\d{1,3}(?:\.\d{1,3}){3}|\[.*)$")
    registry = site.rlike(rf"(?:^|\.)(?:{'|'.join(REGISTRY_LABELS)})\.[a-z][a-z]$")
    last = lambda labels: F.when(address, site).when(registry, F.substring_index(site, ".", -labels - 1)).otherwise(F.substring_index(site, ".", -labels))
    return {"host": site, "domain": last(2), "suffix": last(1)}


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a URL, as a struct (rule, verdict), or NULL."""
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(
        *[
            F.when(
                ((host == name) | host.endswith("." + name)) & path.startswith(prefix),
                F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
            )
            for verdict, name, prefix in longest
        ]
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior bad rates from outcomes (host, bad): (level, site, bad_rate, bad_rate_low).

    A site is a host, a registered domain or a suffix, as ``level`` tells.
    ``bad`` is 0 or 1.  Rows without a host or an outcome are ignored.
    """
    levels = site_levels(F.col("host"))
    hosts = stored(
        outcomes.where("host <> '' and bad is not null")
        .select("bad", *[site.alias(level) for level, site in levels.items()])
        .groupBy(*levels)
        .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")),
        "host-reputation",
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    overall, strength = prior_strength(suffixes)
    rated = suffixes.withColumn("rate", shrunk(F.col("bad"), F.col("n"), F.lit(overall), strength))
    reputation = _bounded(rated, "suffix", strength)
    for sites, level, above in ((domains, "domain", "suffix"), (hosts, "host", "domain")):
        _, strength = prior_strength(sites)
        rate = shrunk(F.col("bad"), F.col("n"), F.col("prior"), strength)
        rated = sites.join(rated.select(above, F.col("rate").alias("prior")), above).withColumn("rate", rate)
        reputation = reputation.unionByName(_bounded(rated, level, strength))
    return reputation


def _bounded(rated: DataFrame, level: str, strength: float) -> DataFrame:
    low = lower_bound(F.col("rate"), F.col("n"), strength)
    return rated.select(F.lit(level).alias("level"), F.col(level).alias("site"), F.col("rate").alias("bad_rate"), low.alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES) -> DataFrame:
    """Verdict of every page: (page_id, host, path, rule, verdict, bad_rate).

    ``outcomes`` holds (host, bad) of labelled pages.  A rule that covers the URL
    decides; otherwise the host's reputation does.  A host without labelled pages
    has the reputation of its registered domain, or else of its suffix, and is
    allowed when these have none either.  A NULL URL, or one without ``://``, has an empty host and
    path and is allowed.  Repeated rows are each judged.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    matched = matching_rule(F.col("host"), F.col("path"), rules)
    reputation = stored(host_reputation(outcomes), "host-reputation")
    sites = site_levels(F.col("host"))
    for level, site in sites.items():
        known = reputation.where(F.col("level") == level).select(
            F.col("site").alias(f"{level}_site"), F.struct("bad_rate", "bad_rate_low").alias(f"{level}_record")
        )
        located = located.join(known, site == F.col(f"{level}_site"), "left")
    record = F.coalesce(*[F.col(f"{level}_record") for level in sites])
    blocked = F.coalesce(record["bad_rate_low"] > MAX_BAD_RATE, F.lit(False))
    return (
        located.withColumn("match", matched)
        .select(
            "page_id",
            "host",
            "path",
            F.col("match.rule").alias("rule"),
            F.coalesce("match.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
            record["bad_rate"].alias("bad_rate"),
        )
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on all pages, with reputations learned from labelled documents.

    Page addresses carry the number of the document taken from the page
    (``/en/825?page=2``), which links a page to its document's labels.  A page
    is bad when that document is of low quality or toxic.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    labels = read_table(spark, sf_dir, "labels")
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    labelled = labels.groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    outcomes = (
        pages.select(url_host(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
        .join(labelled, "doc_id")
        .select("host", "bad")
    )
    return judge_urls(pages, outcomes)

"""URL filtering by rules and empirical-Bayes host reputation. Uses only built-in Spark functions.

A host's bad-page rate has a beta prior centred on its registered domain's rate, a domain's on its
public suffix's rate, and a suffix's on the global rate. The prior strength is estimated from the
data at each level. Hosts with few labelled pages therefore shrink towards their domain's rate,
while hosts with many stay close to their observed rate.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.core.tables import read_table
from tradewind.llm.filters.hosts import (
    PUBLIC_SUFFIXES,
    host_name,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from tradewind.operators.joins import LookupTable
from tradewind.storage.scratch import materialize

_LEVELS = ("host_key", "domain_key", "suffix_key")
# The default intraclass correlation of outcomes within a host, domain or suffix, and its allowed
# range. Outside this range the beta prior would be improper or would overwhelm the observed data.
_DEFAULT_CORRELATION = 0.1
_CORRELATION_RANGE = (0.001, 0.9)
# Below this shape, the cube root of a gamma variable is no longer approximately normal.
_MIN_BETA_SHAPE = 0.25


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as results show it, such as `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


SITE_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.25,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return each page's `host`, `path`, matched `rule`, `verdict` and host reputation.

    `outcomes` labels pages by `url` and a boolean `is_bad`. The longest matching rule applies, with
    ties broken by rule order. If none matches, `rule` is null and the page is blocked if `bad_bound`,
    the lower credible bound of its host's posterior `bad_rate`, exceeds `max_bad_rate`.

    Returns one row per input row, including null or duplicate ids. URLs that are null or lack `://`
    get an empty host and path and share one reputation. Null outcomes are ignored, and outcomes are
    not deduplicated. With no outcomes, only rules can block a page. Other columns are ignored.
    """
    labelled = outcomes.select("url", F.col("is_bad").cast("boolean"))
    all_urls = labelled.unionByName(pages.select("url"), allowMissingColumns=True)
    reputation = LookupTable(host_reputation(all_urls, confidence, suffixes))

    host, path = F.col("host"), F.col("path")
    url_parts = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias(
        "path"
    )
    parsed = pages.select("page_id", *url_parts).withColumn(
        "host_key", F.xxhash64(host_name(host))
    )
    scored = reputation.join_to(
        parsed, "host_key", spread_by=F.struct("page_id", "path")
    )

    reputation_verdict = F.when(F.col("bad_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    rule_verdicts = [
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    ]
    return scored.select(
        "page_id",
        "host",
        "path",
        F.coalesce(*rule_names, F.lit(None).cast("string")).alias("rule"),
        F.coalesce(*rule_verdicts, reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_bound",
    )


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return the posterior `bad_rate` and lower bound `bad_bound` per `host_key` (hostname hash)."""
    hostname = F.col("name")
    level_names = (
        hostname,
        registered_domain(hostname, suffixes),
        public_suffix(hostname, suffixes),
    )
    counts = (
        outcomes.groupBy(host_name(url_host(F.col("url"))).alias("name"))
        .agg(
            F.count("is_bad").cast("double").alias("n"),
            F.count_if("is_bad").alias("bad"),
        )
        .select(
            *(F.xxhash64(name).alias(key) for name, key in zip(level_names, _LEVELS)),
            "n",
            "bad",
        )
    )
    rate, concentration = F.col("rate"), F.col("size")
    bound = beta_lower_bound(
        rate * concentration, (1 - rate) * concentration, confidence
    ).alias("bad_bound")
    return _shrink_rates(counts, _LEVELS).select(
        "host_key", rate.alias("bad_rate"), bound
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a Beta(`alpha`, `beta`) variable exceeds with probability `confidence`.

    Uses Paulson's (1942) cube-root approximation, which, unlike a normal approximation, captures the
    skew of a small-sample posterior. A tiny `beta` is clamped upwards, which only lowers the bound.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("the confidence must be at least 0.5 and less than 1")
    z = NormalDist().inv_cdf(confidence)
    a = F.try_divide(F.lit(1 / 9), alpha)
    b = 1 / 9 / F.greatest(beta, F.lit(_MIN_BETA_SHAPE))
    spread = F.sqrt(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b)
    cube_root = ((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * spread)
    odds = cube_root**3 * b / a
    return F.when(1 - a > z * F.sqrt(a), odds / (1 + odds)).otherwise(0.0)


def label_spam_pages(pages: DataFrame, chars_per_marker: int = 100) -> DataFrame:
    """Label pages as bad if their `html` has a high density of symbol pairs or keyword separators.

    Pages with null `html` get a null label.
    """
    marker_count = F.regexp_count("html", F.lit(r"[!#$%*]{2}|&amp;&amp;|\| ")).cast(
        "long"
    )
    return pages.select(
        "url", (marker_count * chars_per_marker > F.length("html")).alias("is_bad")
    )


def url_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to its host's spam rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, label_spam_pages(pages), SITE_RULES)


def _shrink_rates(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return the posterior mean `rate` and pseudo-count `size` for each group at the first level.

    Each group's counts are divided by its design effect before being rolled up to the parent level,
    so a single host with many pages cannot dominate its domain's estimate.
    """
    counts = materialize(counts)
    parent_keys = levels[1:]
    correlation = _estimate_correlation(counts, parent_keys)
    design_effect = 1 + F.greatest(F.col("n") - 1, F.lit(0)) * correlation
    pooled = counts.groupBy(*parent_keys).agg(
        *(
            F.zeroifnull(F.sum(F.col(name) / design_effect)).alias(name)
            for name in ("n", "bad")
        )
    )
    if parent_keys:
        priors = LookupTable(
            _shrink_rates(pooled, parent_keys).select(
                parent_keys[0], F.col("rate").alias("prior")
            )
        )
        counts = priors.join_to(counts, parent_keys[0], spread_by=levels[0])
    else:
        totals = pooled.first()
        counts = counts.withColumn(
            "prior", F.lit((totals["bad"] + 0.1) / (totals["n"] + 1))
        )
    prior_strength = 1 / correlation - 1
    concentration = F.col("n") + prior_strength
    rate = (F.col("bad") + prior_strength * F.col("prior")) / concentration
    return counts.select(levels[0], rate.alias("rate"), concentration.alias("size"))


def _estimate_correlation(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate intraclass correlation from the overdispersion of sibling rates (method of moments)."""
    n, n_bad = F.col("n"), F.col("bad").cast("double")
    by_parent = counts.filter(n > 0).groupBy(*parent_keys)
    rate = F.sum(n_bad) / F.sum(n)
    dof = F.count("*") - 1
    sum_squares = F.sum(n_bad * n_bad / n) - F.sum(n_bad) * rate
    moments = by_parent.agg(
        (sum_squares - rate * (1 - rate) * dof).alias("excess"),
        (rate * (1 - rate) * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("room"),
    )
    excess, max_excess = moments.agg(F.sum("excess"), F.sum("room")).first()
    estimate = (max(excess or 0, 0) + _DEFAULT_CORRELATION) / (
        max(max_excess or 0, 0) + 1
    )
    return min(max(estimate, _CORRELATION_RANGE[0]), _CORRELATION_RANGE[1])

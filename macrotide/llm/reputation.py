"""URL filtering by explicit rules and empirical-Bayes host reputation, using only built-in Spark functions.

A host's share of bad pages is estimated from its labelled pages with hierarchical shrinkage: host towards
registered domain, domain towards public suffix, and suffix towards the whole crawl. At each level the prior is a
beta distribution whose mean is the parent's estimate and whose strength is fitted to the variance between that
level's members. A host is blocked only if the lower bound of its posterior exceeds the threshold, so a few bad
pages are not enough to block a site, while an unlabelled host under a consistently bad domain is still blocked.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.columns import ascii_lower, join_lookup
from macrotide.llm.scratch import ScratchDir

# Common two-label public suffixes. For any other host, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationSettings:
    """Block a host whose share of bad pages exceeds ``max_bad_share`` with posterior probability ``confidence``.

    The fitted prior strength, a pseudo-count of pages, is clamped between ``min_strength`` and ``max_strength``.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    min_strength: float = 2.0
    max_strength: float = 200.0
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


DEFAULT_REPUTATION_SETTINGS = ReputationSettings()


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PATH_PATTERN, 1)


def classify_urls(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = DEFAULT_REPUTATION_SETTINGS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``bad_share`` and ``bad_share_bound``.

    The longest matching rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches,
    ``rule`` is null and the verdict falls back to host reputation. Null and malformed URLs map to the empty host,
    which is scored like any other. See ``compute_host_reputation`` for the schema of ``url_labels``. Empty input
    gives empty output, and URLs are never truncated.
    """
    reputation = compute_host_reputation(pages, url_labels, settings).withColumnRenamed(
        "host", "key"
    )
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    joined, lookup_col = join_lookup(parsed, F.col("host"), reputation)
    bad_share = F.col(lookup_col)["bad_share"]
    lower_bound = F.col(lookup_col)["bad_share_bound"]

    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_names = [
        F.when(_matches_rule(rule), rule.host + rule.path) for rule in ranked_rules
    ]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in ranked_rules]
    reputation_verdict = F.when(
        lower_bound > settings.max_bad_share, "block"
    ).otherwise("allow")
    return joined.withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*rule_verdicts, reputation_verdict),
            "bad_share": bad_share,
            "bad_share_bound": lower_bound,
        }
    ).drop(lookup_col)


def compute_host_reputation(
    pages: DataFrame,
    url_labels: DataFrame,
    settings: ReputationSettings = DEFAULT_REPUTATION_SETTINGS,
) -> DataFrame:
    """Return one row per host in either table, with its domain, suffix, label counts and posterior. Runs eagerly.

    ``url_labels`` has a ``url`` and a boolean ``bad`` for each labelled page. Rows are not deduplicated, and a null
    ``bad`` means unlabelled. With no labels at all, every share is 0.5. ``bad_share_bound`` is a rigorous lower
    credible bound: a beta distribution with a pseudo-count of n pages is sub-Gaussian with variance 1 / (4n + 4)
    (Marchal and Arbel, 2017).
    """
    all_urls = url_labels.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    host_counts = all_urls.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad")
    )
    with ScratchDir(pages.sparkSession, "reputation") as scratch:
        hosts = scratch.table(_with_domain_and_suffix(host_counts, settings))
        global_prior = hosts.agg(
            F.expr("coalesce((sum(n_bad) + 0.5d) / (sum(n_labelled) + 1), 0.5d)")
        ).first()[0]

        def sum_counts_by(*group_cols: str) -> DataFrame:
            return hosts.groupBy(*group_cols).agg(
                F.sum("n_labelled").alias("n_labelled"), F.sum("n_bad").alias("n_bad")
            )

        def shrink_to_parent(
            parents: DataFrame, join_key: str, children: DataFrame
        ) -> DataFrame:
            return _shrink_to_prior(
                scratch.table(
                    children.join(
                        parents.selectExpr(join_key, "bad_share as prior"), join_key
                    )
                ),
                settings,
            )

        suffixes = _shrink_to_prior(
            sum_counts_by("suffix").withColumn("prior", F.lit(global_prior)), settings
        )
        domains = shrink_to_parent(
            suffixes, "suffix", sum_counts_by("suffix", "domain")
        )
        margin = F.sqrt(
            -math.log1p(-settings.confidence) / (2 * (F.col("evidence") + 1))
        )
        lower_bound = F.greatest(F.col("bad_share") - margin, F.lit(0.0)).alias(
            "bad_share_bound"
        )
        columns = [
            "host",
            "domain",
            "suffix",
            "n_labelled",
            "n_bad",
            "evidence",
            "bad_share",
            lower_bound,
        ]
        return scratch.result(
            shrink_to_parent(domains, "domain", hosts).select(columns)
        )


def _shrink_to_prior(counts: DataFrame, settings: ReputationSettings) -> DataFrame:
    """Add the posterior mean ``bad_share`` and its pseudo-count ``evidence``, given each row's ``prior`` mean.

    The prior strength s is fitted by the method of moments: a beta-binomial count over n pages has
    1 + (n - 1) / (s + 1) times the variance of a binomial one. Each row's weight is capped at ``max_strength``
    pages so that one very large site cannot dominate the fit.
    """
    dispersion = F.expr(
        "pow(n_bad - n_labelled * prior, 2) / (n_labelled * prior * (1 - prior))"
    )
    weight = F.least(F.col("n_labelled") - 1, F.lit(settings.max_strength))
    moment_estimate = F.sum(
        weight * (dispersion - 1) / (F.col("n_labelled") - 1)
    ) / F.sum(weight)
    correlation = (
        counts.filter("n_labelled > 1 and prior > 0 and prior < 1")
        .agg(moment_estimate)
        .first()[0]
        or 0.0
    )
    fitted_strength = 1 / correlation - 1 if correlation > 0 else math.inf
    strength = min(max(fitted_strength, settings.min_strength), settings.max_strength)
    evidence = F.col("n_labelled") + strength
    bad_share = (F.col("n_bad") + strength * F.col("prior")) / evidence
    return counts.withColumns({"evidence": evidence, "bad_share": bad_share})


def _with_domain_and_suffix(
    hosts: DataFrame, settings: ReputationSettings
) -> DataFrame:
    """Add ``domain`` and ``suffix``, ignoring userinfo, port and a trailing dot. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)$")
    num_suffix_labels = F.when(
        F.substring_index(hostname, ".", -2).isin(*settings.two_label_suffixes), 2
    ).otherwise(1)

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                take_last_labels(num_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                take_last_labels(num_suffix_labels)
            ),
        }
    )


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)

"""Classify URLs by rule, falling back to host reputation. Uses only built-in Spark functions.

Each host's bad-page rate has a beta prior whose mean comes from the other hosts in its registered
domain; the domain's prior in turn comes from the other domains with the same suffix. Prior strengths
are estimated from the observed variance across hosts, domains and suffixes. As a result, a few bad pages
do not block a host in a reputable domain, and an unseen host inherits its domain's reputation.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from feltmill.functions.sql import add_columns, literal, literals, named
from feltmill.operators.joins import lookup_join
from feltmill.sources import files
from feltmill.sources.scratch import materialize_with_count, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes, used by default. Use read_suffixes to load the full list from a file.
TWO_LABEL_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
        "com.br",
    ),
    *(
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "edu.au",
        "gov.uk",
        "ne.jp",
        "net.au",
        "org.au",
        "org.uk",
    ),
    *("blogspot.com", "github.io", "wordpress.com"),
)

# Prior strength as a pseudo-count of labeled pages. The default applies when it cannot be estimated.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 100.0
DEFAULT_STRENGTH = 10.0

# When estimating prior strength, each group's weight is capped at that of a group with this many pages.
_FULL_WEIGHT_PAGES = 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOMAIN_LEVELS = ("suffix", "domain", "site")
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    labeled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    url: str = "url",
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` to each page.

    ``labeled_pages`` has a ``url`` and a boolean ``bad`` column; null means unlabeled. The longest matching
    rule applies, with ties going to the longer host and then to ``block``. If no rule matches, a page is
    blocked when its host's posterior ``bad_rate`` minus ``z_score`` standard deviations exceeds
    ``max_bad_rate``. Without labeled pages, only rules block. The registered domain is the longest match
    in ``suffixes`` (or the last label, if none matches) plus one more label.

    URLs that are null or lack ``://`` get an empty host and path and share one reputation. All rows are
    preserved, including duplicates, and existing output columns are replaced. Empty input returns an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    parsed_pages = _with_url_parts(
        pages.select(
            col(url).alias("url"),
            struct(pages.drop(*_RESULT_COLUMNS)["*"]).alias("row"),
        )
    )
    observations = parsed_pages.selectExpr(
        "site", "CAST(NULL AS boolean) AS bad"
    ).union(_with_url_parts(labeled_pages.select("url", "bad")).select("site", "bad"))
    reputation, site_count = _compute_site_reputation(observations, suffixes)
    lower_bound = f"greatest(bad_rate - {z_score} * deviation, 0)"
    rates = reputation.selectExpr("site", "bad_rate", f"{lower_bound} AS bad_rate_low")
    return add_columns(
        lookup_join(parsed_pages, rates, ["site"], size=site_count),
        fitting=_longest_matching_rule_expr(rules),
    ).selectExpr(
        "row.*",
        "host",
        "path",
        "fitting.rule",
        f"coalesce(fitting.verdict, if(bad_rate_low > {max_bad_rate}, '{BLOCK}', '{ALLOW}')) AS verdict",
        "bad_rate",
        "bad_rate_low",
    )


def read_suffixes(spark: SparkSession, path: str) -> list[str]:
    """Read suffixes from a file in Public Suffix List format, including wildcard and exception rules."""
    lines = (line.split() for line in files.read_text(spark, path).lower().splitlines())
    return [words[0] for words in lines if words and not words[0].startswith("//")]


def _suffix_label_count_expr(suffixes: Sequence[str]) -> str:
    """Build SQL counting the public suffix labels of ``site``. Exceptions take precedence, then the longest rule."""
    suffix_groups = defaultdict(list)
    for suffix in suffixes:
        suffix_groups[
            suffix.startswith("!"), suffix.count(".") + 1, suffix.startswith("*")
        ].append(suffix.lstrip("!*."))
    cases = (
        f"WHEN substring_index(site, '.', {is_wildcard - label_count}) IN ({literals(names)}) THEN {label_count - is_exception}"
        for (is_exception, label_count, is_wildcard), names in sorted(
            suffix_groups.items(), reverse=True
        )
    )
    return f"CASE {' '.join(cases)} WHEN true THEN 1 END"


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``site`` (the host without user info, port or trailing dot)."""
    df = add_columns(
        df,
        host=f"translate(coalesce(regexp_extract(url, '://([^/?#]*)'), ''), '{_UPPER}', '{_UPPER.lower()}')",
        path="coalesce(regexp_extract(url, '://[^/?#]*+([^?#]*)'), '')",
    )
    return add_columns(
        df,
        site="regexp_replace(substring_index(host, '@', -1), '[.]?(:[0-9]*+)?$', '')",
    )


def _longest_matching_rule_expr(rules: Sequence[UrlRule]) -> str:
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    cases = (
        f"""WHEN endswith(concat('.', host), {literal("." + rule.host.lower())})
            AND startswith(path, {literal(rule.path)})
            THEN struct({literal(rule.host + rule.path)} AS rule, '{rule.verdict}' AS verdict)"""
        for rule in ranked_rules
    )
    return (
        f"CASE WHEN false THEN struct('' AS rule, '' AS verdict) {' '.join(cases)} END"
    )


def _compute_site_reputation(
    observations: DataFrame, suffixes: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each site's posterior ``bad_rate`` and standard ``deviation``, along with the site count."""
    sites = observations.groupBy("site").agg(
        *named(pages="count(bad)", bad="count_if(bad)")
    )
    is_ip_address = r"site RLIKE r'^[0-9.]+$|^\['"
    sites, totals = materialize_with_metrics(
        add_columns(
            add_columns(sites, labels=_suffix_label_count_expr(suffixes)),
            suffix=f"if({is_ip_address}, '', substring_index(site, '.', -labels))",
            domain=f"if({is_ip_address}, site, substring_index(site, '.', -labels - 1))",
        ),
        size="count(*)",
        pages="coalesce(sum(pages), 0)",
        bad="coalesce(sum(bad), 0)",
    )
    posterior = group_count = None
    for depth in range(1, len(_DOMAIN_LEVELS) + 1):
        keys = _DOMAIN_LEVELS[:depth]
        groups = sites.groupBy(*keys).agg(*named(pages="sum(pages)", bad="sum(bad)"))
        if posterior is None:
            groups = add_columns(
                groups,
                alpha=f"{totals['bad'] + 1}D",
                evidence=f"{totals['pages'] + 2}D",
            )
        else:
            groups = lookup_join(groups, posterior, keys[:-1], "inner", group_count)
        posterior, group_count = _apply_bayesian_shrinkage(groups, keys)
    stddev = "sqrt(bad_rate * (1 - bad_rate) / (evidence + 1))"
    return (
        add_columns(
            add_columns(posterior, bad_rate="alpha / evidence"), deviation=stddev
        ),
        totals["size"],
    )


def _apply_bayesian_shrinkage(
    groups: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Compute each group's posterior from its parent's posterior, Beta(alpha, evidence - alpha).

    The group's pages are first subtracted from the parent to avoid double counting. Prior strength is
    estimated by the method of moments: the beta-binomial variance is the binomial variance times
    1 + (n - 1) * rho, where rho = 1 / (strength + 1).
    """
    groups, group_count = materialize_with_count(
        add_columns(groups, mean="(alpha - bad) / (evidence - pages)")
    )
    overdispersion = "(try_divide(pow(bad - pages * mean, 2), pages * mean * (1 - mean)) - 1) / (pages - 1)"
    weight = f"(least(pages, {_FULL_WEIGHT_PAGES}) - 1)"
    rho = (
        groups.filter("pages > 1")
        .selectExpr(f"round(sum({weight} * {overdispersion}) / sum({weight}), 6)")
        .first()[0]
    )
    strength = (
        DEFAULT_STRENGTH
        if rho is None
        else max(1 / max(rho, 1 / (MAX_STRENGTH + 1)) - 1, MIN_STRENGTH)
    )
    return (
        groups.selectExpr(
            *keys,
            f"{strength!r}D * mean + bad AS alpha",
            f"{strength!r}D + pages AS evidence",
        ),
        group_count,
    )

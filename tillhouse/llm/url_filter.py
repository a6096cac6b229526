"""Allow or block URLs based on rules and host reputation, using only built-in Spark functions.

A host's share of bad pages is estimated with hierarchical empirical Bayes. Each beta prior is centred on the estimate
for the parent level: host, then registered domain, then public suffix, then all pages. Each level's prior strength is
estimated from the variance between its groups. As a result, a few bad pages aren't enough to block a host, and a host
without labelled pages falls back to its parent's estimate.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is assumed to be the last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.tw edu.au gov.au "
    "gov.uk ne.jp net.au or.jp org.au org.uk".split()
)
# Words that mark a page as advertising for gambling, drugs or pornography.
SPAM_WORDS = tuple(
    "betting bets casino cialis escort jackpot pills porn viagra xxx".split()
)

_HOST_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, as a pseudo-count of pages.
_WEAKEST, _STRONGEST = 2.0, 200.0


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str],
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation for each row of ``pages``.

    ``rules`` maps a host and path, such as ``example.net/en/``, to ``ALLOW`` or ``BLOCK``. A rule matches by path
    prefix on that host and its subdomains. The longest matching rule takes precedence, with ties going to ``BLOCK``.
    An unmatched URL is blocked if ``lower_bound``, the one-sided credible bound on its host's ``bad_share`` at the
    given ``confidence``, exceeds ``max_bad_share``. ``labels`` (``url``, boolean ``bad``) holds the labelled pages.

    URLs that are null or lack ``://`` get an empty host and path, and all count as one host. Null labels are ignored
    and duplicate labels are each counted. With no labels, every URL not blocked by a rule is allowed. Null or duplicate
    ids are passed through, and other columns are ignored.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            "a rule needs a host and a path, and the verdict allow or block"
        )
    parsed = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    reputation = compute_host_reputation(
        parsed.select("host"), labels, confidence, suffixes
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    matched_rule = coalesce(
        *[when(_matches_rule(rule), rule) for rule in sorted_rules],
        lit(None).cast("string"),
    )
    is_block_rule = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = when(isnull("rule"), col("lower_bound") > max_bad_share).otherwise(
        is_block_rule
    )
    enriched = lookup_join(parsed.withColumn("rule", matched_rule), reputation, "host")
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return enriched.select(
        *parsed.columns, "rule", verdict, "labelled_pages", "bad_share", "lower_bound"
    )


def compute_host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``labelled_pages``, the posterior mean ``bad_share`` and its ``lower_bound`` for each distinct ``host``.

    Hosts that differ only in user info, port or a trailing dot belong to the same *site* and share its statistics.
    """
    scratch = Scratch(hosts.sparkSession)
    host_labels = labels.select(
        extract_host(col("url")).alias("host"), col("bad").cast("int")
    )
    by_host = host_labels.unionByName(
        hosts.select("host"), allowMissingColumns=True
    ).groupBy("host")
    host_counts = by_host.agg(
        count("bad").alias("pages"), coalesce(F.sum("bad"), lit(0)).alias("bad")
    )
    host_counts = scratch.save(_with_host_levels(host_counts, suffixes))

    sums = [F.sum(name).cast("double").alias(name) for name in ("pages", "bad")]
    global_counts = host_counts.groupBy("all").agg(*sums)
    posterior = global_counts.withColumn(
        "mean", (col("bad") + 0.5) / (col("pages") + 1)
    )
    parent_level = "all"
    for level in _HOST_LEVELS:
        parents = posterior.select(
            parent_level, struct("pages", "bad", "mean").alias("parent")
        )
        groups = scratch.save(
            lookup_join(
                host_counts.groupBy(parent_level, level).agg(*sums),
                parents,
                parent_level,
            )
        )
        prior_strength = _estimate_prior_strength(groups)
        weight = col("pages") + prior_strength
        mean = (col("bad") + prior_strength * col("parent.mean")) / weight
        posterior = groups.select(
            level, "pages", "bad", mean.alias("mean"), weight.alias("weight")
        )
        parent_level = level

    alpha = col("mean") * col("weight")
    beta = (1 - col("mean")) * col("weight")
    return lookup_join(host_counts.select("host", "site"), posterior, "site").select(
        "host",
        col("pages").cast("long").alias("labelled_pages"),
        col("mean").alias("bad_share"),
        beta_quantile(alpha, beta, 1 - confidence).alias("lower_bound"),
    )


def label_pages_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Derive heuristic labels from ``html``. Return ``url`` and ``bad``, true if the visible text is spam or clutter.

    Intended for pages without manual labels. Clutter has at least one pipe or run of symbols per four words. A page
    without visible words gets a null label.
    """
    # An unclosed element consumes the rest of the page, so the regex never scans the same span twice.
    markup_pattern = (
        r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^>]*>?)"
    )
    visible_text = pages.select(
        "url", regexp_replace("html", markup_pattern, " ").alias("text")
    )
    is_spam = col("text").rlike(
        rf"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, spam_words)) or '(?!)'})(?![a-z])"
    )
    word_count = regexp_count("text", lit(r"\S+"))
    clutter_count = regexp_count("text", lit(r"\||[!#$%*]{2,}+|(?:&amp;){2,}+"))
    return visible_text.select(
        "url", (is_spam | (try_divide(clutter_count, word_count) >= 0.25)).alias("bad")
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing ASCII letters only."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding any query or fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a lower beta quantile by treating the cube roots of two gamma variables as normal (Paulson).

    Accurate when both parameters are at least 2. Otherwise it is biased towards 0, which favours allowing a host.
    """
    if not 0 < probability <= 0.5:
        raise ValueError("the confidence must be at least 0.5 and below 1")
    z = -NormalDist().inv_cdf(probability)
    beta = greatest(beta, lit(1.0))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a * mean_a - z * z * var_a
    root = margin / (
        mean_a * mean_b + z * sqrt(var_a * mean_b * mean_b + var_b * margin)
    )
    return when(
        (mean_a > 0) & (margin > 0), 1 - beta / (beta + alpha * F.pow(root, 3))
    ).otherwise(0.0)


def _matches_rule(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return concat(lit("."), "host").endswith(f".{host.lower()}") & col(
        "path"
    ).startswith(f"/{path}")


def _with_host_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add a column for each level of the host hierarchy. An IP address is its own domain, with a placeholder suffix."""
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = col("site").rlike(r"\A(\[.*|[0-9.]+)\z")

    def extract_trailing_labels(extra_labels: int) -> Column:
        short, long = (
            substring_index("site", ".", -suffix_labels - extra_labels)
            for suffix_labels in (1, 2)
        )
        return when(substring_index("site", ".", -2).isin(*suffixes), long).otherwise(
            short
        )

    return hosts.withColumn("site", site).withColumns(
        {
            "domain": when(is_ip_address, col("site")).otherwise(
                extract_trailing_labels(1)
            ),
            "suffix": when(is_ip_address, "[]").otherwise(extract_trailing_labels(0)),
            "all": lit(""),
        }
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate a level's prior strength (alpha + beta) by the method of moments. More variance gives a weaker prior.

    For beta-binomial counts, the expected squared Pearson residual is 1 + (pages - 1) / (strength + 1), reduced by
    the group's own contribution to the parent's share.
    """
    pages = col("pages")
    share = try_divide("parent.bad", "parent.pages")
    informative_groups = groups.filter((pages > 0) & (share > 0) & (share < 1))
    dof = 1 - pages / col("parent.pages")
    squared_residual = F.pow(col("bad") - pages * share, 2) / (
        pages * share * (1 - share)
    )
    excess, scale = informative_groups.agg(
        F.sum(squared_residual - dof), F.sum((pages - 1) * dof)
    ).first()
    if not scale:
        return _WEAKEST
    return (
        min(max(scale / excess - 1, _WEAKEST), _STRONGEST) if excess > 0 else _STRONGEST
    )

"""URL filtering based on the quality of previously crawled pages from the same host, domain and suffix.

The fraction of good pages is modelled with hierarchical beta priors: a site's prior is centred on its registered
domain, a domain's on its suffix, and a suffix's on the whole crawl. Each level's prior strength is estimated
from the data by the method of moments (Kleinman, JASA 1973). Estimates for sites with few pages therefore shrink
towards their parent levels, and unseen sites are scored from the prior alone.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sqrt,
    transform,
    when,
)

from peerscreen.llm.tables import join_annotations, select_aliased
from peerscreen.llm.text import word_count
from peerscreen.llm.urls import (
    ALLOW,
    BLOCK,
    LONG_SUFFIXES,
    UrlRule,
    find_longest_matching_rule,
    extract_site_levels,
    url_host,
    url_path,
)
from peerscreen.scaling.joins import join_lookup, materialize_and_measure

_LEVELS = ("suffix", "domain", "site")
# Minimum, default and maximum prior strength, in page pseudo-counts. The default applies when data is insufficient.
_WEAKEST, _USUAL, _STRONGEST = 0.5, 10.0, 10_000.0

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"
_PLAIN_WORD_PATTERN = r"(?<!\S)\p{L}[\p{Ll}\p{Lo}\p{M}]*+[.,;:?!]?(?!\S)"


def is_mostly_prose(html: Column) -> Column:
    """Return whether most of a page's visible words are plain words, rather than all caps or wrapped in symbols.

    Pages with no words return false. Pages that were not fetched (null) return null.
    """
    visible_text = array(regexp_replace(html, _MARKUP_PATTERN, " "))
    return transform(
        visible_text,
        lambda text: 2 * regexp_count(text, lit(_PLAIN_WORD_PATTERN))
        > word_count(text),
    )[0]


@dataclass(frozen=True)
class _LevelStats:
    """Per-member ``n_pages`` and ``n_good`` counts for one hierarchy level, and its prior strength in pages."""

    keys: Sequence[str]
    counts: DataFrame
    strength: float

    def passed_up(self, count_col: str) -> Column:
        """Return the effective count a member contributes to its parent. It saturates because the pages are correlated."""
        return coalesce(
            col(count_col) * (self.strength + 1) / (self.strength + col("n_pages")),
            lit(0.0),
        )


@dataclass(frozen=True)
class HostReputation:
    """A host reputation model: outcome counts and priors from suffix to site level, plus crawl-wide effective totals."""

    levels: Sequence[_LevelStats]
    n_pages: float
    n_good: float
    long_suffixes: Collection[str]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, long_suffixes: Collection[str] = LONG_SUFFIXES
    ) -> HostReputation:
        """Fit the model on all ``outcomes`` (``url`` and a boolean ``good``).

        Null outcomes are ignored, duplicate rows are each counted, and URLs with no host are grouped under the
        empty host. With no outcomes, every host has a uniform prior over its fraction of good pages.
        """
        host_outcomes = outcomes.select(
            url_host(col("url")).alias("host"), col("good").cast("int")
        )
        host_counts = host_outcomes.groupBy("host").agg(
            count("good").alias("n_pages"), F.sum("good").alias("n_good")
        )
        child_counts = host_counts.filter(col("n_pages") > 0).withColumns(
            extract_site_levels(col("host"), long_suffixes)
        )
        sum_exprs = [
            F.sum(name).cast("double").alias(name) for name in ("n_pages", "n_good")
        ]
        levels: list[_LevelStats] = []
        for depth in range(len(_LEVELS), 0, -1):
            keys = _LEVELS[:depth]
            counts = materialize_and_measure(
                child_counts.groupBy(*keys).agg(*sum_exprs)
            )
            levels.insert(
                0,
                _LevelStats(keys, counts, _estimate_prior_strength(counts, keys[:-1])),
            )
            child_counts = counts.withColumns(
                {name: levels[0].passed_up(name) for name in ("n_pages", "n_good")}
            )
        n_pages, n_good = child_counts.agg(*sum_exprs).first()
        return cls(levels, n_pages or 0.0, n_good or 0.0, long_suffixes)

    def of_hosts(self, hosts: DataFrame, z_score: float = 1.645) -> DataFrame:
        """Return the posterior mean ``good_share`` and the upper bound ``good_share_bound`` for each ``host``.

        The bound is ``z_score`` standard deviations above the mean, capped at 1.
        """
        posterior = {"weight": lit(self.n_pages + 2), "good": lit(self.n_good + 1)}
        host = col("host")
        estimates = select_aliased(
            hosts,
            {"host": host} | extract_site_levels(host, self.long_suffixes) | posterior,
        )
        for level in self.levels:
            # Use the parent's leave-one-out posterior as the prior to avoid double-counting this member's pages.
            parent_weight = col("weight") - level.passed_up("n_pages")
            prior_mean = (col("good") - level.passed_up("n_good")) / parent_weight
            # Uncertainty in the parent's estimate adds to the variance between its members.
            strength = (
                level.strength * parent_weight / (level.strength + parent_weight + 1)
            )
            posterior = {
                "weight": strength + coalesce("n_pages", lit(0.0)),
                "good": strength * prior_mean + coalesce("n_good", lit(0.0)),
            }
            estimates = (
                join_lookup(estimates, level.counts, level.keys, "left")
                .withColumns(posterior)
                .drop("n_pages", "n_good")
            )
        mean = col("good") / col("weight")
        upper_bound = least(
            mean + z_score * sqrt(mean * (1 - mean) / (col("weight") + 1)), lit(1.0)
        )
        return estimates.select(
            "host", mean.alias("good_share"), upper_bound.alias("good_share_bound")
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        min_good_share: float = 0.5,
    ) -> DataFrame:
        """Add ``host, path, rule, verdict, good_share, good_share_bound`` to each row of ``pages`` based on its ``url``.

        The longest matching rule takes precedence. If no rule matches, a URL is blocked only when its host's
        ``good_share_bound`` is below ``min_good_share``. A null URL, or one without ``://``, has an empty host and path.
        """
        host = url_host(col("url"))
        path = url_path(col("url"))
        scored = join_annotations(
            pages,
            self.of_hosts(pages.select(host.alias("host")).distinct()),
            {"host": host},
        )
        rule = find_longest_matching_rule(rules, col("host"), col("path"))
        reputation_verdict = when(
            col("good_share_bound") < min_good_share, BLOCK
        ).otherwise(ALLOW)
        with_url_parts = scored.withColumns({"host": host, "path": path})
        return with_url_parts.withColumns(
            {
                "rule": rule["name"],
                "verdict": coalesce(rule["verdict"], reputation_verdict),
            }
        )


def _estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior strength (alpha + beta) from the overdispersion among members with the same parent.

    Each member's weight saturates with its page count, so one very large site cannot dominate the estimate.
    """
    n = col("n_pages")
    good_share = col("n_good") / col("n_pages")
    weight = n / (n + _USUAL)
    mean = F.sum(weight * good_share) / F.sum(weight)
    sampling_variation = (
        mean
        * (1 - mean)
        * (F.sum(weight / n) - F.sum(weight * weight / n) / F.sum(weight))
    )
    parent_stats = counts.groupBy(*parent_keys).agg(
        (
            F.sum(weight * good_share * good_share)
            - F.sum(weight) * mean * mean
            - sampling_variation
        ).alias("excess"),
        (
            mean * (1 - mean) * (F.sum(weight) - F.sum(weight * weight) / F.sum(weight))
            - sampling_variation
        ).alias("greatest"),
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("greatest")).first()
    if (max_excess or 0) < 1e-6:
        return _USUAL
    return (
        min(max(max_excess / excess - 1, _WEAKEST), _STRONGEST)
        if excess > 0
        else _STRONGEST
    )

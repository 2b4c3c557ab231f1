"""URL parsing, registered domain extraction, and static allow and block rules."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from peerscreen.llm.text import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
LONG_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.id",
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
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def extract_site_levels(
    host: Column, long_suffixes: Collection[str] = LONG_SUFFIXES
) -> dict[str, Column]:
    """Return the public ``suffix``, registered ``domain`` and ``site`` (host without userinfo, port or trailing dot).

    An IP address is treated as its own domain, with an empty suffix.
    """
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    n_labels = lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        suffixes = [
            suffix for suffix in long_suffixes if suffix.count(".") + 1 == length
        ]
        n_labels = when(
            substring_index(site, ".", -length).isin(suffixes), length
        ).otherwise(n_labels)
    is_ip_address = site.rlike(r"\A(\[.*\]|[\d.]+)\z")

    def get_last_labels(n: Column) -> Column:
        return call_function("substring_index", site, lit("."), -n)

    return {
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(n_labels)),
        "domain": when(is_ip_address, site).otherwise(get_last_labels(n_labels + 1)),
        "site": site,
    }


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def find_longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules take precedence in ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))

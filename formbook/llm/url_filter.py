"""Allow or block URLs by rules and host reputation, using only native Spark expressions.

A host with few pages gives a noisy estimate, so its bad-page rate is shrunk towards that of its
registered domain, the domain's towards that of its public suffix, and the suffix's towards the
global rate. Each level is a beta-binomial model whose prior strength is estimated from the data.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import unique_column_name
from formbook.llm.lines import SYMBOLS
from formbook.llm.staging import staged

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5
# Z-score for a one-sided 95% bound.
CONFIDENCE_Z = 1.645
# Common two-label public suffixes. All other hosts use their last label as the suffix.
TWO_LABEL_SUFFIXES = (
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
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

# Bounds on prior strength: the pseudo-count of pages that a parent contributes to each child.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0
_LEVELS = ("suffix", "domain", "host")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_FINAL_DOT_AND_PORT = r"\.?(?::\d*+)?\z"
_IP_ADDRESS = r"^(?:\d++(?:\.\d++){3}\z|\[)"

_INVISIBLE_HTML = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;|\s++"
_MIN_VISIBLE_CHARS = 20
_MAX_NOISE_SHARE = 0.05


class Rule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def label_pages(pages: DataFrame) -> DataFrame:
    """Heuristically label pages ``bad`` if the visible text in ``html`` is too short or too noisy.

    Intended for unlabelled pages. A page with null ``html`` gets a null label.
    """
    visible_text = pages.select(
        "url", F.regexp_replace("html", _INVISIBLE_HTML, "").alias("visible")
    )
    text_length = F.length("visible")
    noise_count = F.regexp_count("visible", F.lit(f"[{SYMBOLS}!]"))
    return visible_text.select(
        "url",
        (
            (text_length < _MIN_VISIBLE_CHARS)
            | (noise_count > _MAX_NOISE_SHARE * text_length)
        ).alias("bad"),
    )


def compute_host_reputation(
    labelled_pages: DataFrame,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
    z: float = CONFIDENCE_Z,
) -> DataFrame:
    """Estimate the posterior rate of ``bad`` pages for each host in ``url``.

    Each row has ``host``, ``domain``, ``suffix``, the counts ``pages`` and ``bad_pages``, the
    posterior mean ``bad_rate``, and ``least_bad_rate``, a lower bound ``z`` standard deviations
    below the mean. Null labels are not counted, so a host with only null labels inherits its
    domain's rate. Rows are not deduplicated. Pages are pre-aggregated by host in a single pass,
    before any shuffle.

    Hosts are normalized by stripping user info, the port and a trailing dot. An IP address is its
    own domain, with an empty suffix.
    """
    is_bad = F.col("bad").cast("boolean")
    num_suffix_labels = F.when(
        F.substring_index("host", ".", -2).isin(*suffixes), 2
    ).otherwise(1)
    is_ip = F.col("host").rlike(_IP_ADDRESS)
    parent_columns = {
        "suffix": F.when(is_ip, "").otherwise(_last_host_labels(num_suffix_labels)),
        "domain": F.when(is_ip, F.col("host")).otherwise(
            _last_host_labels(num_suffix_labels + 1)
        ),
    }
    host_counts = staged(
        labelled_pages.groupBy(_normalize_host(extract_host("url")).alias("host"))
        .agg(F.count(is_bad).alias("pages"), F.count_if(is_bad).alias("bad_pages"))
        .withColumns(parent_columns)
    )
    totals = [F.sum(name).alias(name) for name in ("pages", "bad_pages")]
    num_pages, num_bad_pages = host_counts.agg(*totals).first()
    global_rate = ((num_bad_pages or 0) + 1) / ((num_pages or 0) + 2)

    posteriors = _with_beta_posterior(
        host_counts.groupBy("suffix")
        .agg(*totals)
        .withColumn("prior", F.lit(global_rate))
    )
    for depth, parent in enumerate(_LEVELS[:-1], 2):
        priors = staged(posteriors.select(parent, F.col("bad_rate").alias("prior")))
        posteriors = _with_beta_posterior(
            host_counts.groupBy(*_LEVELS[:depth]).agg(*totals).join(priors, parent)
        )
    lower_bound = F.greatest(F.col("bad_rate") - z * F.col("deviation"), F.lit(0.0))
    return posteriors.select(
        *reversed(_LEVELS),
        "pages",
        "bad_pages",
        "bad_rate",
        lower_bound.alias("least_bad_rate"),
    )


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
) -> DataFrame:
    """Add a ``verdict`` and diagnostic columns for each ``url``, overwriting same-named columns.

    The longest of the ``rules`` matching ``host`` and ``path`` sets the verdict and is recorded in
    ``rule``; ties are broken by longer host. If no rule matches, a URL is blocked only when its
    host's ``least_bad_rate``, estimated from ``labelled_pages`` (``url``, ``bad``), exceeds
    ``max_bad_rate``; see ``compute_host_reputation``. Unlabelled hosts fall back to their domain.

    URLs that are null or lack ``://`` get an empty host and path, and are scored as one host. All
    rows are returned, including duplicates, and empty input returns no rows. The host table is
    staged, so Spark broadcasts it only if it is small and otherwise splits skewed join partitions.
    """
    unlabelled_pages = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputation_col = unique_column_name(pages, "_reputation")
    reputation = staged(
        compute_host_reputation(
            labelled_pages.selectExpr("url", "CAST(bad AS boolean)").unionByName(
                unlabelled_pages
            )
        ).select(F.struct("host", "bad_rate", "least_bad_rate").alias(reputation_col))
    )
    parsed_pages = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    matched_rule = F.lit(None).cast("struct<name string, verdict string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(_matches_rule(rule), rule_struct).otherwise(matched_rule)
    reputation_verdict = F.when(
        F.col(reputation_col)["least_bad_rate"] > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return (
        parsed_pages.join(
            reputation,
            _normalize_host(F.col("host")) == F.col(reputation_col)["host"],
            "left",
        )
        .withColumns(
            {
                "rule": matched_rule["name"],
                "verdict": F.coalesce(matched_rule["verdict"], reputation_verdict),
                "bad_rate": F.col(reputation_col)["bad_rate"],
                "least_bad_rate": F.col(reputation_col)["least_bad_rate"],
            }
        )
        .drop(reputation_col)
    )


def _matches_rule(rule: Rule) -> Column:
    host_matches = F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}")
    return host_matches & F.col("path").startswith(rule.path)


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), _FINAL_DOT_AND_PORT, "")


def _last_host_labels(count: Column) -> Column:
    return F.call_function("substring_index", F.col("host"), F.lit("."), -count)


def _with_beta_posterior(counts: DataFrame) -> DataFrame:
    """Add each row's beta posterior mean (``bad_rate``) and standard deviation (``deviation``).

    A beta prior with mean ``prior`` and strength ``s`` inflates the variance of a count over ``n``
    pages by a factor of ``1 + (n - 1) / (s + 1)``. The strength is estimated from the observed
    overdispersion.
    """
    dispersion = "pow(bad_pages - pages * prior, 2) / (pages * greatest(prior * (1 - prior), 1e-12))"
    observed = counts.filter("pages > 0")
    (correlation,) = observed.selectExpr(
        f"try_divide(sum({dispersion} - 1), sum(pages - 1))"
    ).first()
    strength = 1 / correlation - 1 if (correlation or 0) > 0 else _STRONGEST_PRIOR
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    weight = F.col("pages") + strength
    rate = (F.col("bad_pages") + strength * F.col("prior")) / weight
    return counts.withColumns(
        {"bad_rate": rate, "deviation": F.sqrt(rate * (1 - rate) / (weight + 1))}
    )

"""URL filter by rules and by the reputation of hosts, learned by empirical Bayes.

Some pages are known to be good or bad.  A host's share of bad pages says little
when few are known, so it is drawn towards that of its registered domain, the
domain towards its suffix and the suffix towards all pages.  Each level's
beta-binomial prior is fitted to how much its members really differ: the more
they do, the less they are drawn.  A host is blocked when even the lower bound
of its posterior share of bad pages is too high.

Everything is a grouped aggregate of counts; only hosts that are blocked meet
the pages again.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.session import checkpoint_dir

# Second labels that belong to the suffix below a country code, as in co.uk.
SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
SUFFIX = rf"(?<![^.])(?:(?:{'|'.join(SECOND_LABELS)})\.[a-z]{{2}}|[^.]+)$"
DOMAIN = rf"(?<![^.])(?:[^.]+\.)?{SUFFIX}"


class UrlRule(NamedTuple):
    """``rule`` is a host and the start of a path, as in ``example.org/news/``; subdomains are meant too."""

    verdict: str
    rule: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z as a-z; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path behind the host, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule for a URL, the first of equally long ones; NULL if none fits."""
    fits = None
    for r in sorted(rules, key=lambda r: -len(r.rule)):
        name, slash, start = r.rule.partition("/")
        here = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fits = F.when(here, found) if fits is None else fits.when(here, found)
    return fits if fits is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _prior_strength(groups: DataFrame) -> float:
    """How many known pages the prior counts as, from groups with ``n`` pages, ``bad`` of them, and the prior's ``mean``.

    Groups that differ no more than chance would have it give a strong prior.
    """
    n, mean = F.col("n"), F.col("mean")
    chance = mean * (1 - mean)
    r = groups.where("n > 0").agg(
        F.sum(n * (F.col("bad") / n - mean) ** 2).alias("spread"), F.sum(chance).alias("chance"), F.sum(chance * (n - 1)).alias("more")
    ).first()
    if not r["more"]:
        return 1.0
    alike = min(max((r["spread"] - r["chance"]) / r["more"], 1e-4), 0.5)
    return 1 / alike - 1


def host_reputation(pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """``host``, ``n`` known pages, ``bad`` ones, the posterior ``share`` of bad pages and its ``lower`` bound.

    ``pages`` has ``host`` and ``is_bad``, which is NULL where nothing is known.
    A host without known pages has the reputation of its domain.  The bound lies
    ``deviations`` standard deviations of the posterior below its mean.
    """
    checkpoint_dir(pages.sparkSession)
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    hosts = (
        pages.groupBy("host")
        .agg(F.count("is_bad").alias("n"), F.count_if(F.col("is_bad")).alias("bad"))
        .select("host", "n", "bad", F.regexp_extract(name, DOMAIN, 0).alias("domain"), F.regexp_extract(name, SUFFIX, 0).alias("suffix"))
        .checkpoint()
    )
    whole = hosts.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    groups = hosts.groupBy("suffix").agg(*counts).withColumn("mean", F.lit(whole))
    for key, members in (("suffix", hosts.groupBy("domain", "suffix").agg(*counts)), ("domain", hosts.drop("suffix"))):
        strength = _prior_strength(groups)
        over = groups.select(F.col(key).alias("over"), *[F.col(c).alias(f"over_{c}") for c in ("n", "bad", "mean")])
        # A member's own pages are no evidence on what to expect of it.
        others = (F.col("over_bad") - F.col("bad") + strength * F.col("over_mean")) / (F.col("over_n") - F.col("n") + strength)
        groups = members.join(over, F.col(key) == F.col("over")).select(*members.columns, others.alias("mean"))
    strength = _prior_strength(groups)
    share = (F.col("bad") + strength * F.col("mean")) / (F.col("n") + strength)
    spread = F.sqrt(share * (1 - share) / (F.col("n") + strength + 1))
    return groups.select("host", "n", "bad", share.alias("share"), (share - deviations * spread).alias("lower"))


def judge_urls(pages: DataFrame, is_bad: Column, rules: Sequence[UrlRule] = (), most_bad: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``.

    ``is_bad`` tells of a row whether the page is bad, NULL where that is not
    known.  The longest rule that fits decides; without one a page is blocked if
    its host is bad for more than ``most_bad`` of its pages, beyond doubt.  A URL
    that is NULL or has no ``://`` has an empty host and path and is judged like
    all others of that kind.  Repeated rows are judged each.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), is_bad.alias("is_bad"))
    # Once written, this side is dealt anew for the join, which can then split a host that most pages have.
    blocked = host_reputation(parts).where(F.col("lower") > most_bad).select(F.col("host").alias("blocked")).checkpoint()
    judged = parts.select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("by_rule"))
    method = F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")
    return judged.join(blocked, F.col("host") == F.col("blocked"), "left").select(
        "page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", method).alias("verdict")
    )


def is_poor_page(html: Column) -> Column:
    """Whether a page's visible text has over one symbol for every ten words; NULL for a page without words."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&nbsp;", " ")
    words = F.size(F.filter(F.split(shown, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    symbols = F.char_length(shown) - F.char_length(F.translate(shown, "#*$%&|<>", ""))
    return F.when(words > 0, 10 * symbols > words)

"""URL filter: explicit host and path rules first, host reputation for the rest.

Reputation is learnt from page outcomes (good or not). Few pages say little about a host,
so its share of good pages is shrunk towards that of its registered domain, the domain's
towards its public suffix, and the suffix's towards all pages. Each step is a beta-binomial
prior whose strength is estimated from how much the units of that level really differ. A host is
blocked only if even the upper bound of its posterior share stays below ``min_good``.
Public suffixes follow the list of publicsuffix.org, of which the package holds a copy.

Null urls, and urls without ``://``, have an empty host and path: no rule fits, and they share
one reputation. Repeated rows count as often as they occur. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.common import stored, unwrapped, wrapped


def suffix_rules(text: str | None = None) -> frozenset[str]:
    """The rules in the text of a public suffix list, by default the packaged one; names also in their ASCII form."""
    if text is None:
        text = resources.files("tenantflow.llm").joinpath("public_suffix_list.dat").read_text("utf-8")
    rules = {line.split()[0].lower() for line in text.splitlines() if line.strip() and not line.startswith("//")}
    ascii_label = lambda x: x if x.isascii() else "xn--" + x.encode("punycode").decode()
    return frozenset(rules | {r[:r.startswith("!")] + ".".join(map(ascii_label, r.removeprefix("!").split("."))) for r in rules})


def suffix_and_domain(host: str | None, rules: Collection[str]) -> tuple[str, str]:
    """Public suffix and registered domain of a host; an address is a domain of its own without a suffix."""
    name = (host or "").rpartition("@")[2]
    if name.startswith("["):
        return "", name.partition("]")[0] + "]"
    name = name.partition(":")[0].rstrip(".")
    labels = name.split(".")
    if labels[-1].isdigit():
        return "", name
    at = len(labels) - 1  # without a rule the last label is the suffix
    for i in range(len(labels)):
        rest, above = ".".join(labels[i:]), ".".join(labels[i + 1:])
        if "!" + rest in rules:
            at = i + 1
            break
        if rest in rules or above and "*." + above in rules:
            at = i
            break
    return ".".join(labels[at:]), ".".join(labels[max(at - 1, 0):])


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host followed by the start of a path, such as ``example.org/shop``."""

    pattern: str
    allow: bool


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path (without query and fragment) of a url."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"^[\s\S]*?://([\s\S]*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``pattern`` and ``allow``, else null.

    The rules become one expression, which suits lists of up to some hundred rules.
    """
    found = None
    for r in sorted(rules, key=lambda r: (-len(r.pattern), r.pattern)):
        name, slash, start = r.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        value = F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.allow).alias("allow"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<pattern:string,allow:boolean>")


def host_reputation(outcomes: DataFrame, z: float = 1.64, suffixes: Collection[str] | None = None) -> DataFrame:
    """Posterior share of good pages per host from rows of ``host`` and ``good`` (boolean).

    Returns ``host, n_pages, good_share, good_low, good_high``. Rows with a null ``good`` only
    make the host known; such a host takes over what is known of its domain. ``suffixes`` comes
    from ``suffix_rules``; without it the packaged list counts.
    """
    hosts = outcomes.groupBy("host").agg(
        F.sum(F.col("good").cast("long")).alias("k"), F.count("good").alias("n")).fillna(0, ["k"])
    rules = suffix_rules() if suffixes is None else suffixes
    place = F.udf(lambda host: suffix_and_domain(host, rules), "suffix string, domain string")
    hosts = stored(hosts.withColumn("place", place("host")).select("host", "k", "n", "place.*"))  # the steps below read it several times
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
    total = suffixes.agg(F.sum("k").alias("k"), F.sum("n").alias("n")).first()
    overall = ((total["k"] or 0) + 1) / ((total["n"] or 0) + 2)

    suffixes = _shrink(suffixes.withColumn("prior", F.lit(overall))).select("suffix", F.col("share").alias("prior"))
    domains = _shrink(domains.join(suffixes, "suffix")).select("domain", F.col("share").alias("prior"))
    found = _shrink(hosts.join(domains, "domain"))
    sd = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return found.select("host", F.col("n").alias("n_pages"), F.col("share").alias("good_share"),
                        F.greatest(F.lit(0.0), F.col("share") - z * sd).alias("good_low"),
                        F.least(F.lit(1.0), F.col("share") + z * sd).alias("good_high"))


def _shrink(units: DataFrame) -> DataFrame:
    """Add the posterior mean ``share`` of units with ``k`` good of ``n`` pages and a ``prior`` mean.

    The prior's ``strength`` (in pages) is the method-of-moments estimate over all units: the less
    they spread beyond what chance alone would give, the stronger the prior.
    """
    p, n = F.col("prior"), F.col("n")
    some = units.where("n > 0")
    # E[(k - np)^2] = np(1-p)(1 + (n-1) rho), where rho = 1 / (strength + 1).
    s = some.agg(F.sum((F.col("k") - n * p) ** 2 - n * p * (1 - p)).alias("excess"),
                 F.sum(n * (n - 1) * p * (1 - p)).alias("scale")).first()
    rho = (s["excess"] or 0.0) / s["scale"] if s["scale"] else 0.0
    strength = min(1000.0, max(1.0, 1 / rho - 1)) if rho > 0 else 1000.0
    return units.withColumn("strength", F.lit(strength)).withColumn(
        "share", (F.col("k") + strength * p) / (n + strength))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule], url_col: str = "url",
                min_good: float = 0.5, suffixes: Collection[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``good_high`` to ``pages``.

    ``outcomes`` has ``url`` and ``good``. Hosts without outcomes are allowed. ``suffixes`` are the
    rules of another public suffix list than the packaged one, read by ``suffix_rules``.
    """
    host, path = url_parts(F.coalesce(F.col(url_col), F.lit("")))
    seen = outcomes.select(url_parts(F.coalesce(F.col("url"), F.lit("")))[0].alias("host"), "good")
    reputation = host_reputation(seen, suffixes=suffixes).select(F.col("host").alias("_host"), F.col("good_high").alias("_high"))
    judged = (wrapped(pages, url_col).withColumns({"host": host, "path": path})
              .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
              .join(reputation, F.col("host") == F.col("_host"), "left"))
    by_host = F.when(F.col("_high") < min_good, "block").otherwise("allow")
    by_rule = F.when(F.col("_rule.allow"), "allow").otherwise("block")
    out = judged.withColumns({
        "rule": F.col("_rule.pattern"), "verdict": F.when(F.col("_rule").isNull(), by_host).otherwise(by_rule),
        "good_high": F.col("_high")})
    return unwrapped(out, pages.columns, (url_col,), ("host", "path", "rule", "verdict", "good_high"))


def page_outcome(html: Column) -> Column:
    """Whether a page reads like prose: false if marks such as ``#*$%&|`` crowd its visible text."""
    seen = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    words = F.size(F.split(F.trim(seen), r"\s+"))
    return F.length(F.regexp_replace(seen, r"[^#*$%&|!]+", "")) * 3 < words

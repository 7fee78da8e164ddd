"""Filters pages by the reputation of their host, shrunk towards its domain and suffix.

Labelled pages give each host a share of bad ones. Few labels say little, so
the share is drawn towards that of the registered domain, the domain's towards
that of its suffix, and the suffix's towards the overall one, each through a
beta-binomial prior whose weight is estimated from how much such shares really
differ. A host is blocked when even the lower bound of its posterior is high. A host
without labelled pages is judged by its domain's bound, else by its suffix's.
Rules for single hosts and paths come first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.runtime import write_and_reload

#: Share of bad pages above which a host is blocked, and how many standard deviations below the mean the bound lies.
MOST_BAD = 0.5
DEVIATIONS = 2.0
#: A rule is a host, with all its subdomains, and the start of a path; the longest fitting rule decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Suffixes of two labels under which domains are registered.
_SUFFIXES = "co.uk org.uk ac.uk gov.uk com.au net.au org.au co.nz co.jp co.kr co.in co.za com.br com.cn com.mx com.tr".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring({0}, locate('://', {0}) + 3)".format("url"))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = (F.col(host) == name) | F.col(host).endswith(f".{name}")
        found = F.when(fits & F.col(path).startswith(f"/{start}"), F.lit(rule)).otherwise(found)
    return found


def _levels(host: str) -> dict[str, Column]:
    name = F.regexp_replace(host, ":[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    # the parts of a numeric address name no owner, so it stands alone
    address = name.rlike(r"^[0-9.]+$")
    suffix = F.when(address, name).when(two.isin(_SUFFIXES), two).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(address, name).when(two.isin(_SUFFIXES), F.substring_index(name, ".", -3)).otherwise(two)
    return {"everything": F.lit(""), "suffix": suffix, "domain": domain}


def reputations(outcomes: DataFrame) -> DataFrame:
    """``outcomes``: ``host`` and ``bad`` (0 or 1) per labelled page.

    Returns for each ``name`` of every ``level`` (suffix, domain and host) its
    labelled ``pages``, the posterior ``mean`` and the ``bound`` below it.
    """
    counts = outcomes.where("bad is not null").groupBy("host").agg(F.sum("bad").cast("double").alias("bad"), F.count("*").alias("pages"))
    own = write_and_reload(counts.withColumns(_levels("host")), "host-outcomes")
    names = ["everything", "suffix", "domain", "host"]
    means = own.groupBy("everything").agg((F.sum("bad") + 0.5).alias("held"), (F.sum("pages") + 1).alias("size"))
    found = []
    for above, level in zip(names, names[1:]):
        part = own.groupBy(above, level).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        # what the level above knows without this part's own pages
        prior = (F.col("held") - F.col("bad")) / (F.col("size") - F.col("pages"))
        part = part.join(means.select(above, "held", "size"), above).withColumn("prior", F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), prior)))
        # how much more the shares differ than chance alone explains; a prior weighs at least as much as one page
        chance = F.col("prior") * (1 - F.col("prior"))
        excess = F.sum(F.col("pages") * (F.col("bad") / F.col("pages") - F.col("prior")) ** 2 - chance)
        spread = F.coalesce(F.try_divide(excess, F.sum(chance * (F.col("pages") - 1))), F.lit(0.0))
        weight = part.agg((1 / F.greatest(F.lit(1e-3), F.least(F.lit(0.5), spread)) - 1).alias("weight"))
        means = part.drop("held", "size").crossJoin(F.broadcast(weight)).select(  # one row
            level, "pages", (F.col("weight") * F.col("prior") + F.col("bad")).alias("held"), (F.col("weight") + F.col("pages")).alias("size")
        )
        means = write_and_reload(means, f"{level}-outcomes")  # else every level would work out those above it again
        found.append(means.select(F.lit(level).alias("level"), F.col(level).alias("name"), "pages", "size", (F.col("held") / F.col("size")).alias("mean")))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("size") + 1))
    return reduce(DataFrame.union, found).select("level", "name", "pages", "mean", (F.col("mean") - DEVIATIONS * deviation).alias("bound"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict for every page.

    ``pages``: ``page_id`` and ``url``; ``outcomes``: ``page_id`` and ``bad`` for
    some of them. Returns ``page_id``, ``host``, ``path``, the ``rule`` that
    fits (or null) and the ``verdict``: ``allow`` or ``block``. Hosts are
    allowed if no page of their suffix is labelled. A null url has an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    labelled = pages.join(outcomes.select("page_id", "bad"), "page_id").select("host", "bad")
    known = write_and_reload(reputations(labelled), "reputations")
    hosts = pages.select("host").distinct().withColumns(_levels("host")).drop("everything")
    levels = ["host", "domain", "suffix"]
    for level in levels:
        own = known.where(F.col("level") == level).select(F.col("name").alias(level), F.col("bound").alias(f"{level}_bound"))
        hosts = hosts.join(own, level, "left")
    blocked = hosts.where(F.coalesce(*(f"{level}_bound" for level in levels)) > MOST_BAD).select("host", F.lit("block").alias("reputation"))
    judged = pages.withColumn("rule", fitting_rule("host", "path", rules)).join(blocked, "host", "left")
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, "reputation", F.lit("allow")).alias("verdict"))

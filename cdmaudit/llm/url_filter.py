"""URL filter with redirect equivalence.

Rules allow or block hosts and paths.  A blocked site often lives on under other addresses, so pages
that redirect to each other or name each other as canonical form one class of aliases: connected
components over these links carry a block to every alias that no rule allows explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmaudit.llm.components import connected_components
from cdmaudit.llm.scratch import Scratch

URL_PARTS = r"^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
META_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, f"(?s){URL_PARTS}", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, f"(?s){URL_PARTS}", 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits the host or a parent domain, and the path's start."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """Links from a page's ``url`` to the address that its ``html`` redirects to or calls canonical.

    Tags inside comments don't count.  Relative addresses are completed from the page's own.  An ampersand between the parts of a query may
    be escaped, as HTML asks for.  Pages without such a tag have no link.
    """
    html = F.when(F.contains("html", F.lit("<!--")), F.regexp_replace("html", "(?s)<!--.*?(-->|$)", "")).otherwise(F.col("html"))
    pages = pages.select("url", html.alias("html"))
    target = F.explode(F.array(F.regexp_extract("html", CANONICAL_LINK, 1), F.regexp_extract("html", META_REFRESH, 1)))
    found = pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", target.alias("to")).where("to != ''")
    found = found.withColumn("to", F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&"))
    scheme = F.regexp_extract("url", r"^(.*?:)//", 1)
    site = F.regexp_extract("url", r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    full = (
        F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(scheme, "to"))
        .when(F.col("to").startswith("/"), F.concat(site, "to"))
        .when(F.col("to").startswith("?"), F.concat(F.regexp_extract("url", r"^([^?#]*)", 1), "to"))
        .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), "to"))
    )
    return found.select("url", full.alias("to"))


def resolved(path: Column) -> Column:
    """The path without ``.`` and ``..``; an empty one is ``/``."""
    parts = F.slice(F.split(path, "/"), F.lit(2), F.size(F.split(path, "/")))
    up = F.element_at(parts, -1).isin(".", "..")  # such an end stands for a folder

    def follow(kept: Column, part: Column) -> Column:
        parent = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(part == "..", parent).when(part == ".", kept).otherwise(F.array_append(kept, part))

    followed = F.aggregate(parts, F.array().cast("array<string>"), follow)
    whole = F.concat(F.lit("/"), F.array_join(followed, "/"), F.when(up & (F.size(followed) > 0), "/").otherwise(""))
    return F.when(path == "", "/").when(F.contains(path, F.lit("/.")), whole).otherwise(path)


def address(url: Column) -> Column:
    """Host, resolved path and query: scheme and fragment don't tell pages apart.  Empty without a host."""
    query = F.coalesce(F.regexp_extract(url, rf"(?s){URL_PARTS}(\?[^#]*)", 3), F.lit(""))
    return F.when(host_of(url) == "", "").otherwise(F.concat(host_of(url), resolved(path_of(url)), query))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, redirects: DataFrame | None = None) -> DataFrame:
    """The verdict on every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html`` and may have other columns.  ``redirects`` may
    add links (``url``, ``to``) from a crawler's log.  Returns ``page_id``, ``host``, ``path``,
    ``rule`` (NULL: none fits) and ``verdict``.  An explicit rule decides.  A page without one is
    blocked if any alias of it is blocked by a rule, else allowed.  URLs that are NULL or lack
    ``://`` have an empty host and path, match no rule and have no aliases.
    """
    scratch = Scratch(pages.sparkSession, "url-aliases")
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "to"))
    links = links.select(address(F.col("url")).alias("a"), address(F.col("to")).alias("b")).where("a != '' AND b != ''")
    aliases = scratch.save(connected_components(links, scratch), "aliases")

    host, path = (F.regexp_extract("node", "(?s)^([^/?]*)([^?]*)", part) for part in (1, 2))
    blocked = aliases.where(matching_rule(host, path, rules)["verdict"] == "block").select("component").distinct()
    blocked = aliases.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit(True).alias("alias_blocked"))

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(blocked, "address", "left")
    inherited = F.when(F.col("alias_blocked"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", inherited).alias("verdict")
    )

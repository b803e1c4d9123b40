"""Allow and block rules for web addresses, extended to the aliases of an address.

Addresses that redirect to each other or name each other as canonical are
aliases: connected components of the links between them. A page without a
rule of its own is blocked if one of its aliases is, unless a rule allows one
of them; a page's own rule always decides. Built-in column functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.components import connected_components, join_per_key
from subscriber_analytics.session import Frames

ALLOW, BLOCK = "allow", "block"
# A tag ends before the next one at the latest. What a possessive or atomic part (*+, ?>) has matched is
# not tried anew, so pages full of unclosed tags are read once.
_LINK = r"(?is)<link\s(?>[^<>]*?\brel\s*+=\s*+[\"']?canonical\b)[^<>]*+>"
_REFRESH = r"(?is)<meta\s(?>[^<>]*?\bhttp-equiv\s*+=\s*+[\"']?refresh\b)[^<>]*+>"
_HREF = r"(?is)\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'>]+)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with `path`."""

    address: str
    verdict: str

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return self.address[len(self.host) :]


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of `address` and `verdict`, or null; allow wins over an equal block."""
    found = F.lit(None).cast("struct<address:string,verdict:string>")
    for rule in sorted(rules, key=lambda one: (len(one.address), one.verdict == ALLOW)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.address).alias("address"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """An address without scheme and fragment, by which aliases are compared; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(F.lit("://"), host_of(url), path_of(url), query))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, its steps `.` and `..` carried out."""

    def step(done: Column, name: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(name == "..", up).when(name == ".", done).otherwise(F.concat(done, F.array(name)))

    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
    folder = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.when(path.contains("/."), F.concat(F.array_join(steps, "/"), folder)).otherwise(path)


def _resolved(link: Column, url: Column) -> Column:
    """An absolute address for a link found on the page `url`; null for what names no page of a host."""
    target = F.trim(link)
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)?", 1))
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, _without_dots(path), rest))
        .when(target.startswith("?"), F.concat(site, path_of(url), target))
        .when(target.rlike("^(?:$|#|[A-Za-z][A-Za-z0-9+.-]*:)"), None)
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )


def _links(url: Column, html: Column) -> Column:
    """The canonical address and the redirect targets that a page names."""
    canonical = F.transform(
        F.regexp_extract_all(html, F.lit(_LINK), F.lit(0)),
        lambda tag: F.concat(*[F.regexp_extract(tag, _HREF, group) for group in (1, 2, 3)]),
    )
    refresh = F.transform(
        F.regexp_extract_all(html, F.lit(_REFRESH), F.lit(0)), lambda tag: F.regexp_extract(tag, _TARGET, 1)
    )
    return F.transform(F.concat(canonical, refresh), lambda target: _resolved(target, url))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
    redirects: DataFrame | None = None,
) -> DataFrame:
    """One row per row of `pages`: its id, `host`, `path`, `rule` (null without one) and `verdict`.

    Links between addresses come from the pages' canonical and refresh tags
    and from `redirects`, a table of `source` and `target` addresses. Pages
    that neither a rule nor an alias decides are allowed, among them those
    with a null url or one without a host. Repeated rows are judged alike.
    """
    frames = Frames(pages.sparkSession)
    url = F.col("url")
    read = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        (F.lit(None).cast("string") if html_col is None else F.col(html_col)).alias("html"),
    )
    linked = read.select(_address(url).alias("left"), F.explode(_links(url, F.col("html"))).alias("to")).select(
        "left", _address(F.col("to")).alias("right")
    )
    if redirects is not None:
        linked = linked.unionByName(
            redirects.select(_address(F.col("source")).alias("left"), _address(F.col("target")).alias("right"))
        )
    aliases = connected_components(linked.where("left is not null and right is not null"))
    verdict = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    classes = (
        aliases.withColumn("verdict", verdict)
        .groupBy("component")
        .agg(
            F.max(F.col("verdict") == BLOCK).alias("blocked"),
            F.max(F.col("verdict") == ALLOW).alias("allowed"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    blocked = classes.where("blocked and not coalesce(allowed, false)").select("component")
    blocked_aliases = aliases.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("by_alias"))

    judged = frames.keep(
        read.select("id", host_of(url).alias("host"), path_of(url).alias("path"), _address(url).alias("address")).withColumn(
            "rule", matching_rule(F.col("host"), F.col("path"), rules)
        )
    )
    addresses = judged.groupBy("address").agg(F.count(F.lit(1)).alias("n")).join(blocked_aliases, "address", "left")
    # A url that is null or has no host has no address to look up.
    with_address = join_per_key(judged.where("address is not null"), addresses, "address", judged.count())
    without = judged.where("address is null").withColumn("by_alias", F.lit(None).cast("boolean"))
    return with_address.unionByName(without).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("rule.address").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("by_alias"), BLOCK), F.lit(ALLOW)).alias("verdict"),
    )

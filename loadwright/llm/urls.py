"""URL rules that follow redirects and canonical links.

A blocked page often stays reachable under other addresses that redirect to it
or name it as their canonical address.  Addresses joined by such links form one
group; a block on one of them holds for all but those that a rule allows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.components import connected_components
from loadwright.llm.storage import Workspace


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, from a path prefix on; an empty prefix is the whole host."""

    verdict: str
    host: str
    path: str = "/"


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """The host behind the first ``://``, A-Z in lower case; empty without one."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path behind the host, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """An address without its fragment, which no server sees, and with its host in lower case."""
    behind = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.concat(F.lower(F.substring_index(url, "://", 1)), F.lit("://"), host_of(url), behind))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``size``, ``rule`` and ``verdict``; null when none fits."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(len(rule.host + rule.path)).alias("size"), F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fitting))


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The targets as whole addresses, seen from the page; null where an address cannot be read."""

    def whole(url: str, target: str) -> str | None:
        try:
            return urljoin(url, unescape(target))
        except ValueError:
            return None

    for batch in batches:
        targets = [whole(u, t) for u, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(targets, pa.string())], names=["url", "target"])


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(a, b)``: each page's address with the one it redirects to or names as canonical.

    Targets may be relative to the page and hold HTML entities.
    """
    html = F.col(html_column)
    # The cheap test in front keeps the patterns away from pages without such a tag.
    target = F.when(F.lower(html).contains("canonical"), F.array(F.regexp_extract(html, _CANONICAL, 1))).otherwise(F.array())
    target = F.concat(target, F.when(F.lower(html).contains("http-equiv"), F.array(F.regexp_extract(html, _REFRESH, 1))).otherwise(F.array()))
    url = F.col(url_column)
    found = pages.select(url.alias("url"), F.explode(target).alias("target")).where("target <> '' and url is not null")
    whole = found.mapInArrow(_resolved, "url string, target string")
    return whole.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b")).dropna().where("a <> b")


def judge_pages(pages: DataFrame, rules: Sequence[Rule], carry: list[str], redirects: DataFrame | None = None, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Judge every page: the columns ``carry`` as the struct ``row``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits a page's own address decides.  Without one, the
    page is blocked if a rule blocks any address it is linked with, else
    allowed.  An allow rule protects only what it fits.  Links come from
    the pages and from ``redirects``, a table ``(a, b)`` of addresses such as a
    crawler records.  A null url has no host, no links and is allowed.
    """
    space = Workspace(pages.sparkSession, "urls")
    links = page_links(pages, url_column, html_column)
    if redirects is not None:
        links = links.union(redirects.select(address_of(F.col("a")).alias("a"), address_of(F.col("b")).alias("b")).dropna())
    groups = space.keep(connected_components(space.keep(links), space))
    decided = best_rule(host_of(F.col("node")), path_of(F.col("node")), rules).getField("verdict")
    blocked = groups.where(decided == "block").select("component").distinct()
    linked = space.keep(groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("group_verdict")))
    url = F.col(url_column)
    judged = pages.select(F.struct(*carry).alias("row"), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    own = best_rule(F.col("host"), F.col("path"), rules)
    return judged.join(linked, "address", "left").select(
        "row", "host", "path", own.getField("rule").alias("rule"), F.coalesce(own.getField("verdict"), "group_verdict", F.lit("allow")).alias("verdict")
    )

"""Allow and block rules for URLs, looked up in a trie.

A rule is a verdict with a host and a path. It fits its host and all subdomains
when the URL's path starts with the rule's path. The trie holds the host's
labels from the right (com, example, www), then the path's segments, so one walk
finds every fitting rule; the longest one decides (host and path together, and
at equal length the one with the longer host, then block).

Up to `MAX_RULES` rules are broadcast as one trie, since each Python worker holds it.
More rules than that stay in a table: every distinct URL is joined with the rules of
its host and of the domains above it, and the same order picks the longest.

Defined results for odd input: a null URL or one without `://` has an empty host
and path and fits no rule. URLs that no rule fits get the default verdict.
Repeated rows are judged one by one; an empty table gives an empty result; all
other columns are kept as they are unless they carry the name of a result
column, which is then replaced.
"""

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000
_END = None


def _segments(path: str) -> tuple[list[str], str]:
    """Whole segments, each with its closing slash, and the open rest."""
    *whole, rest = path.split("/")
    return whole, rest


class RuleTrie:
    """Rules by reversed host labels and path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r}")
            host = host.lower()
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(("host", label), {})
            whole, rest = _segments(path)
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            rank = (len(host) + len(path), len(host), verdict == "block")
            node.setdefault(_END, []).append((rest, rank, host + path, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Rule text and verdict of the longest fitting rule."""
        best = None
        whole, rest = _segments(path)
        tails = [*whole, rest]
        node = self.root
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            below = node
            for depth, segment in enumerate(tails):
                for open_end, *entry in below.get(_END, ()):
                    if segment.startswith(open_end) and (best is None or entry[0] > best[0]):
                        best = entry
                if depth == len(whole):
                    break
                below = below.get(("path", segment))
                if below is None:
                    break
        return None if best is None else (best[1], best[2])


def url_parts(url):
    """Host (A-Z lower-cased) and path columns of a URL column."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3))).otherwise(F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _judge_by_join(urls: DataFrame, rules: Sequence[tuple[str, str, str]], default: str) -> DataFrame:
    """(host, path, judged) for distinct (host, path) rows, with the rules as a table."""
    known = urls.sparkSession.createDataFrame(rules, "verdict string, rule_host string, rule_path string")
    known = known.withColumn("rule_host", F.lower("rule_host"))
    labels = F.split("host", "[.]", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    near = urls.select("host", "path", F.explode(domains).alias("rule_host")).join(known, "rule_host")
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "verdict",
    )
    best = near.where(F.startswith("path", "rule_path")).groupBy("host", "path").agg(F.max(rank).alias("best"))
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    found = F.when(F.col("best").isNotNull(), F.struct("best.rule", "best.verdict")).otherwise(none)
    return urls.join(best, ["host", "path"], "left").select("host", "path", found.alias("judged"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """`pages` with host, path, rule and verdict; `rules` are (verdict, host, path)."""
    host, path = url_parts(F.col("url"))
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct(*[pages[c] for c in others]).alias("row"), pages[url_col].alias("url"))
    parts = parts.select("row", host.alias("host"), path.alias("path"))
    if len(rules) > MAX_RULES:
        judged = _judge_by_join(parts.select("host", "path").distinct(), rules, default)
        return parts.join(judged, ["host", "path"]).select("row.*", "host", "path", "judged.rule", "judged.verdict")
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        trie = shared.value
        found = [trie.match(h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    judged = parts.withColumn("judged", judge("host", "path"))
    return judged.select("row.*", "host", "path", "judged.rule", "judged.verdict")

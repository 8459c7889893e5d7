"""Allow and block lists for URLs, matched by a trie.

The trie first follows the host's labels from the last to the first and then
the path's segments.  A rule holds for its host, all of its subdomains and
every path that starts with the rule's, even in the middle of a segment.  The
match with most host labels wins, then the longest path; if a rule is listed
under both verdicts, it blocks.  The list is a parameter of bounded size, and
travels to the tasks with the function that reads it.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.tables import ascii_lower, read_text_table

MAX_RULES = 1_000_000
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))
_PATH, _ENDS = "/", "*"


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Nested dictionaries by reversed host label, then by whole path segment.

    A node's ``"*"`` lists the rules that end inside the next segment, as
    ``(start of segment, rule, verdict)``, longest first.
    """
    trie: dict = {}
    for n, (verdict, host, path) in enumerate(sorted(rules, reverse=True)):  # block before allow
        if n >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules")
        node = trie
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault((_PATH,), {})
        *whole, rest = path.split("/")
        for segment in whole:
            node = node.setdefault(segment, {})
        ends = node.setdefault((_ENDS,), [])
        if all(rest != start for start, _, _ in ends):
            ends.append((rest, host + path, verdict))
            ends.sort(key=lambda e: -len(e[0]))
    return trie


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """``(rule, verdict)`` of the winning rule, or nothing."""
    roots, node = [], trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if (_PATH,) in node:
            roots.append(node[(_PATH,)])
    segments = path.split("/")
    for node in reversed(roots):
        found = None
        for segment in segments:
            found = next(((rule, verdict) for start, rule, verdict in node.get((_ENDS,), ()) if segment.startswith(start)), found)
            node = node.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def host_and_path(url: Column) -> dict[str, Column]:
    """Host (A-Z lower-cased) and path; both are empty if the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return {"host": ascii_lower(F.regexp_extract(text, parts, 1)), "path": F.regexp_extract(text, parts, 2)}


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` (null if none) and the ``verdict``."""
    trie = build_trie(rules)

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [match(trie, h, p) or (None, otherwise) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["rule", "verdict"])

    split = pages.drop("host", "path", "rule", "verdict").withColumns(host_and_path(F.col(url)))
    return split.withColumn("_judged", judge("host", "path")).select(*split.columns, "_judged.*")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_text_table(spark, root, "pages", ["page_id", "url"])).drop("url")

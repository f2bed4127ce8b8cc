"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.tables import collect_in_chunks
from oddsmith.session import checkpoint, ship_package

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_PATH_SEGMENT = re.compile(r"[^/]*/|[^/]+")
# Memory overhead per rule in the trie, excluding its characters.
_BYTES_PER_RULE = 600


class Rule(NamedTuple):
    """A URL rule. Fields are in precedence order, so the rule that compares greatest takes priority."""

    length: int
    host_length: int
    verdict: str
    rule: str


_MATCH_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"
_MATCH_ARROW_TYPE = pa.struct(
    zip(Rule._fields, (pa.int32(), pa.int32(), pa.string(), pa.string()))
)


class _TrieNode:
    """A node with edges to subdomains (``labels``) and subpaths (``folders``), and ``rules`` keyed by path suffix."""

    __slots__ = ("labels", "folders", "rules")

    def __init__(self):
        self.labels, self.folders, self.rules = {}, {}, {}


class RuleTrie:
    """A trie of rules, indexed by host labels from right to left and then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        # Nodes reference each other by index, so that a trie of any depth can be pickled.
        self._nodes, self._longest_rest = [_TrieNode()], 0
        for host, path, verdict in rules:
            if verdict not in VERDICTS:
                raise ValueError(
                    f"the rule {host}{path} has the verdict {verdict!r}, and not one of {VERDICTS}"
                )
            node, (*segments, suffix) = self._nodes[0], path.split("/")
            for label in reversed(host.split(".")):
                node = self._child(node.labels, label)
            for segment in segments:
                node = self._child(node.folders, f"{segment}/")
            rule = Rule(len(host + path), len(host), verdict, host + path)
            node.rules[suffix] = max(rule, node.rules.get(suffix, rule))
            self._longest_rest = max(self._longest_rest, len(suffix))

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        node, matches = self._nodes[0], []
        for label in reversed(host.split(".")):
            if label not in node.labels:
                break
            node = self._nodes[node.labels[label]]
            matches.extend(self._along(node, path))
        return max(matches, default=None)

    def _along(self, node: _TrieNode, path: str) -> Iterator[Rule]:
        for segment in (*_PATH_SEGMENT.findall(path), ""):
            if node.rules:
                prefixes = (
                    segment[:size]
                    for size in range(min(len(segment), self._longest_rest) + 1)
                )
                yield from (
                    node.rules[prefix] for prefix in prefixes if prefix in node.rules
                )
            if segment not in node.folders:
                return
            node = self._nodes[node.folders[segment]]

    def _child(self, edges: dict[str, int], name: str) -> _TrieNode:
        if name not in edges:
            edges[name] = len(self._nodes)
            self._nodes.append(_TrieNode())
        return self._nodes[edges[name]]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    default: str = "allow",
    bare_hosts: bool = False,
    max_trie_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return each page's ``key``, the ``host`` and ``path`` of its ``url``, and the matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased;
    ``bare_hosts`` also strips the userinfo, port and trailing dot. Host and path are empty if the URL is
    null or has no ``://``. A rule matches its host and all subdomains when its path is a prefix of the URL's.
    Precedence goes to the longest rule, then the longest host, then block over allow. If no rule matches, the
    rule is null and the verdict is ``default``. Duplicate rows are preserved, empty input gives an empty
    result, and other columns may have any names.

    A rule with a null path matches every path, and rules without a host or a verdict are ignored. A rule list
    too large for one trie of ``max_trie_bytes`` is applied in several passes, with the same result.
    """
    ship_package(pages.sparkSession)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?\z", "")
    urls = pages.select(
        F.col(key).alias("key"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL")
    normalized_rules = valid_rules.select(
        _lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )

    result_df = urls.withColumn("match", F.lit(None).cast(_MATCH_TYPE))
    rule_bytes = _BYTES_PER_RULE + 2 * F.octet_length(F.concat("host", "path"))
    for chunk_index, chunk in enumerate(
        collect_in_chunks(normalized_rules, rule_bytes, max_trie_bytes)
    ):
        trie = pages.sparkSession.sparkContext.broadcast(
            RuleTrie(zip(*chunk.to_pydict().values()))
        )
        result_df = checkpoint(result_df) if chunk_index else result_df
        result_df = result_df.withColumn(
            "match", F.greatest("match", _longest_match(trie))
        )
    verdict = F.coalesce("match.verdict", F.lit(default))
    return result_df.select(
        F.col("key").alias(key), "host", "path", "match.rule", verdict.alias("verdict")
    )


def _longest_match(trie: Broadcast) -> Column:
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())),
            _MATCH_ARROW_TYPE,
        )

    return F.arrow_udf(match_urls, _MATCH_TYPE)("host", "path")


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

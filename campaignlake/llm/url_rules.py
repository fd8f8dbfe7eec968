"""Allowing and blocking URLs by rules on hosts and paths; the longest rule that fits decides.

The rules form a trie: first the host's labels from the last to the first,
then the path's segments. One walk along a URL meets every rule that fits it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass
class Node:
    """A host label or a path segment; ``rules`` holds what the next, perhaps unfinished, segment must start with."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)


class RuleTrie:
    """Finds the longest rule for a host and path. Of equally long ones that with the longer host counts, and of rules that are alike a block."""

    def __init__(self, rules: Sequence[Rule]):
        self.root = Node()
        for rule in sorted(rules, key=lambda r: r.verdict == BLOCK):
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.labels.setdefault(label, Node())
            *whole, unfinished = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            node.rules[unfinished] = rule

    def find(self, host: str, path: str) -> Rule | None:
        best, segments = None, path.split("/")
        node = self.root
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            below = node
            for segment in segments:
                for start, rule in below.rules.items():
                    if segment.startswith(start) and (best is None or len(rule.text) >= len(best.text)):
                        best = rule
                below = below.segments.get(segment)
                if below is None:
                    break
        return best


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """The host after the first ``://``, in lower case, and the path up to ``?`` or ``#``; both empty without ``://``."""
    def part(i: int) -> F.Column:
        return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, most_bytes: int = 64 << 20) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` is the text of the longest rule that fits, else null, and the
    verdict is then ``default``. A null URL, or one without ``://``, has an
    empty host and path, which no rule fits. Repeated rows are judged each.
    The trie is broadcast; rules that take more than ``most_bytes`` are joined
    to the hosts instead, with the same result.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    trie = RuleTrie(rules)
    if len(pickle.dumps(list(rules))) > most_bytes:
        return _judge_by_join(urls, rules, default)
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [shared.value.find(h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [r and r.text for r in found], "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    return urls.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")


def _judge_by_join(urls: DataFrame, rules: Sequence[Rule], default: str) -> DataFrame:
    """The same for rules too many to broadcast: each different URL meets the rules of its host and parent hosts."""
    table = urls.sparkSession.createDataFrame([(r.host.lower(), r.path, r.text, r.verdict) for r in rules], "on string, start string, rule string, verdict string")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rank = F.struct(F.length("rule").alias("length"), F.length("on").alias("host_length"), (F.col("verdict") == BLOCK).alias("block"), "rule", "verdict")
    best = (
        urls.select("host", "path").distinct().withColumn("on", F.explode(parents)).join(table, "on")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path").agg(F.max(rank).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )

"""Allow and block rules for URLs.

Rules are kept in a trie over reversed host labels, and below each host in a trie over
path segments, so a lookup takes as many steps as the URL has parts, however many rules
there are. A rule fits its host and all subdomains when the URL's path starts with the
rule's path. Of the rules that fit, the one with the longest host wins, then the one with
the longest path. If the same rule is listed as allow and as block, block holds.

The trie travels with the tasks; its size is that of the rule list, which the caller
gives, and doesn't depend on the URLs. A null URL or one without "://" has an empty host
and path; only a rule with an empty host would fit it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.llm.text import LOWER_TABLE

ALLOW, BLOCK = "allow", "block"
_HOST = re.compile(r"[/?#]")
_PATH = re.compile(r"[?#]")


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path of a URL."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST.search(rest)
    at = end.start() if end else len(rest)
    return rest[:at].translate(LOWER_TABLE), _PATH.split(rest[at:], maxsplit=1)[0]


class RuleTrie:
    """Rules (verdict, host, path) by reversed host labels and path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")) if host else []:
                node = node.setdefault(label, {})
            *whole, last = path.split("/")
            node = node.setdefault(None, {})
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {})
            if ends.get(last, (None,))[0] != BLOCK:
                ends[last] = (verdict, host + path)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The verdict and text of the longest rule that fits, or None."""
        found, node = self._below(self.root.get(None), path), self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._below(node.get(None), path) or found
        return found

    @staticmethod
    def _below(node: dict | None, path: str) -> tuple[str, str] | None:
        """The last segment of a rule's path may be the beginning of the URL's."""
        found = None
        for segment in path.split("/"):
            if node is None:
                break
            ends = node.get(None, {})
            best = max((e for e in ends if segment.startswith(e)), key=len, default=None)
            found = ends[best] if best is not None else found
            node = node.get(segment)
        return found


def judge_url(url: Column, rules: Iterable[tuple[str, str, str]], otherwise: str = ALLOW) -> Column:
    """Struct (host, path, rule, verdict) of each URL; without a fitting rule ``otherwise`` holds."""
    trie = RuleTrie(rules)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            host, path = split_url(url)
            verdict, rule = trie.find(host, path) or (otherwise, None)
            rows.append((host, path, rule, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return judge(url)

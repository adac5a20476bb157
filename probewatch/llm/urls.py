"""URL parsing and rule matching. Null URLs and URLs without ``://`` have empty components."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from probewatch.functions.columns import ColumnOrName
from probewatch.llm.expressions import ascii_lower, or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.com/en/``."""
        return self.host + self.path


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host: the text from the first ``://`` to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path: the text after the host, up to a ``?`` or ``#``."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none match.

    Block rules take precedence on ties.
    """
    cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))

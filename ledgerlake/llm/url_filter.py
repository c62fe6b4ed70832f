"""Allow or block URLs by host and path, using the longest matching rule."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import BatchColumns, long_column, map_batches
from ledgerlake.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
# Each Python worker holds the full trie in memory, at tens of bytes per rule character.
MAX_RULE_CHARACTERS = 10_000_000

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule such as ``block example.org/private/``."""
        verdict, target = line.split()
        host, slash, path = target.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers longer rules, then longer hosts, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _Node:
    # Keyed by host label or path segment. Segments keep a trailing slash, so the two never collide.
    children: dict[str, "_Node"] = field(default_factory=dict)
    # Keyed by the text after the rule path's last slash, which is prefix-matched to a URL segment.
    rules: dict[str, Rule] = field(default_factory=dict)
    ending_lengths: tuple[int, ...] = ()


class RuleTrie:
    """A trie of rules keyed by reversed host labels followed by path segments.

    Lookup cost scales with the URL's labels and segments, not with the number of rules.
    """

    def __init__(
        self, rules: Iterable[Rule], max_characters: int = MAX_RULE_CHARACTERS
    ) -> None:
        self._root = _Node()
        n_characters = 0
        for rule in rules:
            n_characters += len(rule.name)
            if n_characters > max_characters:
                raise ValueError(f"The rules exceed {max_characters} characters.")
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
                raise ValueError(f"A rule must allow or block a host: {rule}")
            self._add(rule._replace(host=rule.host.translate(_ASCII_LOWER)))

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the highest-precedence matching rule, or ``None``. ``host`` must be lowercase."""
        return max(
            self._matches(host, path), key=lambda rule: rule.precedence, default=None
        )

    def _add(self, rule: Rule) -> None:
        *segments, last_segment = rule.path.split("/")
        node = self._root
        for key in (
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in segments),
        ):
            node = node.children.setdefault(key, _Node())
        if (
            last_segment not in node.rules
            or rule.precedence > node.rules[last_segment].precedence
        ):
            node.rules[last_segment] = rule
        node.ending_lengths = tuple({*node.ending_lengths, len(last_segment)})

    def _matches(self, host: str, path: str) -> Iterator[Rule]:
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                for length in node.ending_lengths:
                    if rule := node.rules.get(segment[:length]):
                        yield rule
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def apply_url_rules(
    pages_df: DataFrame, rules: RuleTrie, default: str = ALLOW
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each ``(page_id, url)`` row.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes URLs that
    are null or lack ``://``, whose host and path are empty. Duplicate rows and rows with a null id
    are preserved. Empty input produces empty output. No shuffle is required.
    """
    broadcast_rules = pages_df.sparkSession.sparkContext.broadcast(rules)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            hosts = batch["host"].to_pylist()
            paths = batch["path"].to_pylist()
            matches = list(map(broadcast_rules.value.longest_match, hosts, paths))
            names = [rule and rule.name for rule in matches]
            yield [
                *batch.columns,
                names,
                [rule.verdict if rule else default for rule in matches],
            ]

    return map_batches(
        pages_df.select(long_column("page_id"), url_host("url"), url_path("url")),
        match_partition,
        "page_id long, host string, path string, rule string, verdict string",
    )

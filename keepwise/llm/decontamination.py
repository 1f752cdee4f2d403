"""Benchmark decontamination: passages of test items found in documents by a generalised suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.columns import add_columns, store

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bytes of UTF-8 text: A-Z lowered, what isn't part of a word made a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_LOWER = {c: c + 32 for c in range(65, 91)}
MAX_ITEM_WORDS = 1_000_000
"""Words of test items in one automaton, which is broadcast.  Larger item sets are searched for in several passes."""


def words(text: str | None) -> list[bytes]:
    """The text's words: runs of digits, letters with A-Z lowered, and anything beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


class ItemAutomaton:
    """All passages of a set of items, each state standing for passages that end at the same places."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, self.ids.setdefault(word, len(self.ids) + 1))
        # What a passage ending in a state shows to be there, by the words it needs: items with a window or all of
        # theirs ending here.
        self.shown: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            need, state = min(window, len(item)), 0
            for i, word in enumerate(item, 1):
                at = state = self.next[state][self.ids[word]]
                if i >= need:
                    while self.length[self.link[at]] >= need:
                        at = self.link[at]
                    self.shown.setdefault(at, {}).setdefault(need, set()).add(name)
        self.least = min((min(window, len(item)) for _, item in items if item), default=0)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, code: int) -> int:
        """The state of the passages that end with ``code`` after those of ``last``."""
        known = self.next[last].get(code)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        new = self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and code not in self.next[at]:
            self.next[at][code] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][code]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, code, known)
        return new

    def _split(self, at: int, code: int, known: int) -> int:
        """Give the shorter passages of ``known``, which now end in more places, a state of their own."""
        copy = self._state(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = copy
        while at >= 0 and self.next[at].get(code) == known:
            self.next[at][code] = copy
            at = self.link[at]
        return copy

    def search(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive) covered by item windows, joined where they touch, and the items shown."""
        codes = np.fromiter(map(self.ids.get, text_words, repeat(0)), np.int32, len(text_words))
        outside = np.flatnonzero(np.concatenate(([0], codes, [0])) == 0)
        long_enough = np.flatnonzero(np.diff(outside) > self.least) if self.least else []
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for r in long_enough:
            start = int(outside[r])
            state = matched = 0
            for i, code in enumerate(codes[start:int(outside[r + 1]) - 1].tolist(), start + 1):
                while state and code not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(code, 0)
                matched = matched + 1 if state else 0
                if matched >= self.least and (size := self._hit(state, matched, found)):
                    first = i - size
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return spans, found

    def _hit(self, state: int, matched: int, found: set[str]) -> int:
        """Length of the longest passage ending here that item windows cover; adds the items they are of."""
        size = matched if matched >= self.window else 0
        while state > 0:
            for need, names in self.shown.get(state, {}).items():
                if matched >= need:
                    found |= names
                    size = max(size, need)
            state = self.link[state]
            matched = self.length[state]
        return size


def build_automata(benchmark: DataFrame, window: int = 10, item_id: str = "item_id",
                   text: str = "text") -> Iterator[Broadcast]:
    """Broadcast automata that cover all items, each built from at most about ``MAX_ITEM_WORDS`` words."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // (4 * MAX_ITEM_WORDS)) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().collect()
        listed = sorted((r.item, w) for r in rows if (w := words(r.text)))
        if listed or not part:
            yield spark.sparkContext.broadcast(ItemAutomaton(listed, window))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add what each document shares with the items of ``benchmark`` (``item_id``, ``text``).

    ``n_words`` (long); ``passages``, the word ranges (``first``, ``after``)
    inside an occurrence of ``window`` consecutive item words, or of a whole
    item that has fewer; and ``item_ids``, the items with such an occurrence,
    sorted.  Null texts have no words, null items and items without words
    match nothing, and repeated items count once.
    """
    found = _search_all(docs if keep is None else docs.select(*dict.fromkeys([*keep, text])), benchmark, window, text)
    return found if keep is None else found.select(*keep, "n_words", "passages", "item_ids")


def _search_all(docs: DataFrame, benchmark: DataFrame, window: int, text: str, rest: bool = False) -> DataFrame:
    """:func:`find_passages` with all columns; ``rest``: adds the text without its passages under that name."""
    for i, automaton in enumerate(build_automata(benchmark, window)):
        docs = _search(store(docs) if i else docs, automaton, text, bool(i), rest)
    return docs


def _search(docs: DataFrame, automaton: Broadcast, text: str, again: bool, rest: bool) -> DataFrame:
    """One pass; ``again``: joined with what earlier passes have found."""

    def search(texts: list, *before: list) -> list[list]:
        counts, passages, items = [], [], []
        for i, value in enumerate(texts):
            listed = words(value)
            spans, names = automaton.value.search(listed)
            if again:
                spans = _joined([*spans, *((p["first"], p["after"]) for p in before[0][i])])
                names = names | set(before[1][i])
            counts.append(len(listed))
            passages.append([{"first": a, "after": b} for a, b in spans])
            items.append(sorted(names))
        left = [[_without(t, p) if p else t for t, p in zip(texts, passages)]] if rest else []
        return [counts, passages, items, *left]

    return add_columns(docs, [text, *["passages", "item_ids"] * again],
                       "n_words long, passages array<struct<first: long, after: long>>, item_ids array<string>"
                       + ", rest string" * rest, search)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, after in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(after, out[-1][1]))
        else:
            out.append((first, after))
    return out


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5,
                    text: str = "text") -> DataFrame:
    """``docs`` with shared passages cut out of ``text``, without documents of which they cover over ``max_coverage``.

    Documents that share nothing, and null texts, stay as they are.  Columns are unchanged.
    """
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = plain.columns[docs.columns.index(text)]
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["after"] - p["first"])
    # Found and cut in one step: a second one would double the Python processes that a task needs.
    return _search_all(plain, benchmark, window, at, rest=True).where(hit <= max_coverage * F.col("n_words")) \
        .select(*[F.col("rest" if c == at else c) for c in plain.columns]).toDF(*docs.columns)


def _without(text: str, passages: list) -> str:
    """``text`` without the words of ``passages`` and what stands between them."""
    at = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    out, end = [], 0
    for p in passages:
        out.append(text[end:at[p["first"]][0]])
        end = at[p["after"] - 1][1]
    return "".join([*out, text[end:]])

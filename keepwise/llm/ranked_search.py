"""Ranked word search: the best documents for each of many long queries, without scoring every document.

Queries go in blocks of bounded size to all documents.  A task indexes a run of
documents by the words that the queries ask for, then answers each query in two
steps.  The query's rare words are added up first, into one score for each
document that holds any of them.  These sums then count as a single further
word beside the common ones, each with a known largest share of a score, and
documents are visited in order.  Only words whose shares together could lift a
document into the best ``k`` so far bring up candidates; the others are looked
up for those candidates alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.llm.columns import store

QUERY_BLOCK_BYTES = 4 << 20
"""Query text, about, that one pass over the documents answers; it is broadcast."""
INDEX_ENTRIES = 4_000_000
"""Words of documents that a task indexes at once, about."""
RARE = 16  # a word in fewer than one in so many documents of an index is rare there
_STRIDE = 4096  # documents visited between two looks at the score to beat
# Bytes as words see them: A-Z lowered, other ASCII but letters and digits blank.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lowered."""
    return (text or "").encode().translate(_PLAIN).split()


@dataclass
class QueryBlock:
    """The queries of one pass: their words as numbers, and how often each query has which."""

    numbers: dict[bytes, int]
    items: list[tuple[np.ndarray, np.ndarray]]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for each query: (``item_id``, ``rank``, ``doc_id``, ``score``).

    Scores are whole numbers: for each of the query's words, repeats included,
    the word's weight times its count's share, which saturates with the count
    and sinks with the document's length (see ``_weights`` and ``_shares``).
    Only scores above 0 rank; equal ones rank by smaller ``doc_id``; ``rank``
    starts at 1.

    A missing text has no words.  Equal query rows are one query; rows that
    share an ``item_id`` but not a text are queries of their own.  Documents
    without an id take no part, and repeated ones count each time.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"),
                                                        F.col(text).alias("text"))
    asked = queries.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    asked = store(asked.withColumn("query", F.xxhash64("item_id", "text")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BLOCK_BYTES
    found = None
    for block in range(blocks):
        names, shared = _query_block(asked.where(F.pmod("query", F.lit(blocks)) == block))
        known = spark.sparkContext.broadcast(shared)
        part = store(_search(rows, known, names, k))
        known.destroy()
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.drop("text"), "query").select("item_id", "rank", "doc_id", "score")


def _query_block(asked: DataFrame) -> tuple[np.ndarray, QueryBlock]:
    numbers: dict[bytes, int] = {}
    names, items = [], []
    for query in asked.select("query", "text").toLocalIterator():
        counts = Counter(terms(query["text"]))
        names.append(query["query"])
        items.append((np.array([numbers.setdefault(t, len(numbers)) for t in counts], np.int64),
                      np.array(list(counts.values()), np.int64)))
    return np.array(names, np.int64), QueryBlock(numbers, items)


def _search(rows: DataFrame, known: Broadcast, names: np.ndarray, k: int) -> DataFrame:
    """(``query``, ``doc_id``, ``score``): at least the ``k`` best of each query, from every task that has any."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value.numbers
        for batch in batches:
            lengths, words, counts = [], [], []
            for value in batch["text"]:
                listed = terms(value.as_py())
                met = Counter(map(numbers.get, listed))
                met.pop(None, None)
                lengths.append(len(listed))
                words.append(np.fromiter(met, "<u4", len(met)).tobytes())
                counts.append(np.fromiter(met.values(), "<u4", len(met)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (lengths, words, counts))],
                                             names=["doc_id", "length", "words", "counts"])

    # Only the words that queries ask for are kept, by number.
    entries = store(rows.mapInArrow(look_up, "doc_id long, length long, words binary, counts binary"))
    n, total = entries.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = _weights(_document_counts(entries, len(known.value.numbers)), n)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = known.value.items
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for ids, lengths, words, counts, of in _gathered(batches):
            index = Index(ids, words, of, weights[words] * _shares(counts, lengths[of], n, total), len(weights))
            best = [index.best(*item, *so_far, k) for item, so_far in zip(items, best)]
        sizes = [len(scores) for scores, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, sizes)), *(pa.array(np.concatenate(c)) for c in zip(*best))],
                names=["query", "score", "doc_id"])

    return entries.mapInArrow(answer, "query long, score long, doc_id long")


def _document_counts(entries: DataFrame, size: int) -> np.ndarray:
    """In how many documents each word stands; there are only as many words as one block of queries has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(size, np.int64)
        for batch in batches:
            met += np.bincount(np.frombuffer(b"".join(batch["words"].to_pylist()), "<u4"), minlength=size)
        found = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(met[found])], names=["word", "n"])

    counts = np.zeros(size, np.int64)
    for row in entries.select("words").mapInArrow(count, "word long, n long").groupBy("word") \
            .agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["word"]] = row["n"]
    return counts


def _weights(found_in: np.ndarray, n: int) -> np.ndarray:
    """A word's weight: higher the fewer of the ``n`` documents hold it, in thousandths of a natural logarithm."""
    return np.floor(1000 * np.log((2 * n + 2) / (2 * found_in + 1))).astype(np.int64)


def _shares(counts: np.ndarray, lengths: np.ndarray, n: int, total: int) -> np.ndarray:
    """What a word that stands ``counts`` times in a document of ``lengths`` words is worth, in millionths."""
    relative = 75 + 25 * lengths * n // (total or 1)
    return 1_000_000_000 * counts // (1000 * counts + 12 * relative)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents in runs of bounded size: ids, lengths, and of all their words number, count and document."""
    held, size = [], 0
    for batch in batches:
        # A batch is itself cut where it holds long documents.
        sizes = np.array([len(w) // 4 for w in batch["words"].to_pylist()], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // INDEX_ENTRIES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            held.append(batch.slice(start, end - start))
            size += int(sizes[start:end].sum())
            if size >= INDEX_ENTRIES:
                yield _run(held)
                held, size = [], 0
    if held:
        yield _run(held)


def _run(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(batches)
    listed = table["words"].to_pylist()
    words, counts = (np.frombuffer(b"".join(c), "<u4").astype(np.int64) for c in (listed, table["counts"].to_pylist()))
    of = np.repeat(np.arange(len(listed)), [len(w) // 4 for w in listed])
    return table["doc_id"].to_numpy(), table["length"].to_numpy(), words, counts, of


class Index:
    """The documents of one run by word, with what each entry adds to a score."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, of: np.ndarray, shares: np.ndarray, size: int):
        order = np.argsort(words, kind="stable")
        self.ids, self.of, self.shares = ids, of[order], shares[order]
        self.ends = np.append(0, np.cumsum(np.bincount(words, minlength=size)))

    def best(self, words: np.ndarray, repeats: np.ndarray, scores: np.ndarray, found: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of one query, given those of earlier runs."""
        lists = self._lists(words, repeats)
        bounds = np.array([shares.max() for _, shares in lists])
        order = np.argsort(bounds)
        lists, reach = [lists[i] for i in order], np.cumsum(bounds[order])
        for start in range(0, len(self.ids), _STRIDE):
            beaten = scores[k - 1] if len(scores) >= k else 1
            # Words up to here can't lift a document to the score to beat by themselves.
            weak = int(np.searchsorted(reach, beaten))
            if weak == len(lists):
                break
            sums = np.zeros(min(_STRIDE, len(self.ids) - start), np.int64)
            for of, shares in lists[weak:]:
                a, b = np.searchsorted(of, (start, start + len(sums)))
                sums[of[a:b] - start] += shares[a:b]
            near = np.flatnonzero(sums)
            for i in range(weak - 1, -1, -1):
                near = near[sums[near] + reach[i] >= beaten]
                of, shares = lists[i]
                at = np.minimum(np.searchsorted(of, near + start), len(of) - 1)
                hit = of[at] == near + start
                sums[near[hit]] += shares[at[hit]]
            near = near[sums[near] >= beaten]
            if len(near):
                scores, found = np.append(scores, sums[near]), np.append(found, self.ids[near + start])
                order = np.lexsort((found, -scores))[:k]
                scores, found = scores[order], found[order]
        return scores, found

    def _lists(self, words: np.ndarray, repeats: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(documents, shares) of each common word, and of all rare ones together."""
        lists, rare = [], []
        for word, times in zip(words, repeats):
            a, b = self.ends[word], self.ends[word + 1]
            if a < b:
                (rare if (b - a) * RARE < len(self.ids) else lists).append((self.of[a:b], self.shares[a:b] * times))
        if rare:
            of, at = np.unique(np.concatenate([o for o, _ in rare]), return_inverse=True)
            sums = np.zeros(len(of), np.int64)
            np.add.at(sums, at, np.concatenate([s for _, s in rare]))
            lists.append((of, sums))
        return lists

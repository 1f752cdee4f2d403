"""Katz back-off language model over word pairs, counted and looked up in tables spread over the cluster.

The model predicts a word from the one before it.  A pair seen in training has
its Good-Turing discounted share; any other falls back to the word's own
probability, scaled so that all words after a history add up to one.  A word's
own probability is its count and a half; all words never seen have one place.

So the log probability of a text is a sum: of each word's own, of each
history's back-off weight, and, for pairs seen in training, of what they gain
over that.  Frequent words and pairs are known to every task; the gains of the
others lie in buckets of pairs, and their words in a table to join.  That split
only saves shuffling: no word is left out or merged with others.

Pairs travel as packed arrays, a row for each slice of documents and bucket of
pairs, because a row per pair would take several times the corpus on disk.
Words and pairs go by hashes: of 64 bits for words, and of 48 bits for the
million pairs or so of a bucket, which mistakes about one pair in 10^8.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.llm.columns import store

FREQUENT_WORDS = 200_000
FREQUENT_PAIRS = 65_536
"""How many words and, at most, pairs are broadcast."""
SLICE_TOKENS = 1_000_000
BUCKET_TOKENS = 1_000_000
"""Tokens that a task gathers before it sends them on, and that a bucket of pairs holds, about."""
DISCOUNTED = 5
"""Pairs seen more often than this keep their whole count."""
END = ""
_NO_ID = -(1 << 63)  # stands in for a missing id, as packed arrays hold no nulls
_HASHED = np.uint64(1 << 63)  # marks the code of a word that isn't listed
_WORDS_AT_ONCE = 100_000  # kept as single objects, before they become codes
_PAIRS = "bucket long, histories binary, following binary, counts binary, seen binary"


def words(text: bytes | None) -> Iterator[list[bytes]]:
    """Runs of anything but ASCII blanks, A-Z lowered, so many at a time."""
    rest = (text or b"").lower()
    while rest:
        found = rest.split(None, _WORDS_AT_ONCE)
        rest = found.pop() if len(found) > _WORDS_AT_ONCE else b""
        yield found


@dataclass
class Vocabulary:
    """What every task knows of single words: the listed ones have places from 1 on, the end of a text the last."""

    places: dict[bytes, int]
    counts: np.ndarray  # by place
    tokens: int
    types: int

    @property
    def end(self) -> int:
        return len(self.counts) - 1

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts by themselves."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))

    def codes(self, found: list[bytes]) -> np.ndarray:
        """The place of each listed word, and a hash of each other one."""
        codes = np.fromiter(map(self.places.get, found, repeat(0)), np.uint64, len(found))
        others = np.flatnonzero(codes == 0)
        codes[others] = np.array([xxhash.xxh3_64_intdigest(found[i]) for i in others.tolist()], np.uint64) | _HASHED
        return codes

    def buckets(self, histories: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Bucket of each pair: one for each history, or for frequent ones as many as their count asks for."""
        spread = (1 + self.counts * 8 // BUCKET_TOKENS).astype(np.uint64)
        part = _mixed(following) % spread[_places(histories)]
        return (_mixed(histories + (part << np.uint64(32))) >> np.uint64(8)) % np.uint64(self.n_buckets)

    @property
    def n_buckets(self) -> int:
        return 1 + self.tokens // BUCKET_TOKENS


@dataclass
class KatzModel:
    vocabulary: Broadcast
    pairs: DataFrame  # a row per bucket: its pairs, how often they were seen, and their second words where not listed
    weights: Broadcast  # discounts by count; by place, what _weights gives
    frequent: Broadcast  # sorted keys of the most frequent pairs, and their gains


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows of packed pairs hold megabytes, so few of them go to Python at once."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "8m")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _places(codes: np.ndarray) -> np.ndarray:
    """Places of listed words, 0 for others."""
    return np.where(codes < _HASHED, codes, 0).astype(np.int64)


def _mixed(codes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _keys(histories: np.ndarray, following: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(histories) + following) >> np.uint64(16)


def _slices(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, lengths, histories, codes) of many texts at once: two entries for each text, then two for each token."""
    ids, lengths, codes, pending, size = [], [], [], [], 0

    def made() -> tuple[np.ndarray, ...]:
        every = np.concatenate([*codes, vocabulary.codes(pending)])
        # Each text ends with the end, which is what the first word of the next one follows.
        before = np.concatenate([np.array([vocabulary.end], np.uint64), every[:-1]])
        return np.array(ids, np.int64), np.array(lengths, np.int64), before, every

    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            length = 1
            for found in words(text):
                length += len(found)
                pending += found
                if len(pending) >= _WORDS_AT_ONCE:
                    codes.append(vocabulary.codes(pending))
                    pending = []
            pending.append(b"")
            ids.append(name)
            lengths.append(length)
            size += length
            if size >= SLICE_TOKENS:
                yield made()
                ids, lengths, codes, pending, size = [], [], [], [], 0
    if ids:
        yield made()


def _by_bucket(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where the entries of each bucket are."""
    order = np.argsort(bucket.astype(np.uint16 if buckets < 65536 else np.uint32), kind="stable")
    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
    return ((b, at) for b, at in enumerate(np.split(order, ends[:-1])) if len(at))


def _packed(values: np.ndarray) -> bytes:
    """Eight-byte values, all first bytes before all second ones, without the last ones where they are all zero."""
    if not len(values):
        return b""
    used = max(1, (int(values.view(np.uint64).max()).bit_length() + 7) // 8)
    return bytes([used]) + values.view(np.uint8).reshape(-1, 8)[:, :used].T.tobytes()


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    if not data:
        return np.empty(0, kind)
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view(kind).ravel()


def _joined(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(_unpacked(data, kind) for data in column.to_pylist())])


def _batch(names: str, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names.split())


def _counted_pairs(histories: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs by history, which makes them small when compressed: histories, second words, counts."""
    _, at, counts = np.unique(_keys(histories, following), return_index=True, return_counts=True)
    order = np.argsort(histories[at])
    return histories[at][order], following[at][order], counts[order]


def _pair_rows(vocabulary: Vocabulary, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets of pairs: histories, second words, counts, and those of second words that aren't listed."""
    return _batch("bucket histories following counts seen", [
        (b, *(_packed(c[at]) for c in columns), *[b""] * (4 - len(columns)))
        for b, at in _by_bucket(vocabulary.buckets(*columns[:2]), vocabulary.n_buckets)])


def _stored(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """Histories, second words, counts and the second words' own counts of each stored bucket.

    Pairs that end in a listed word come first, and only the others have their words' counts stored.
    """
    columns = [batch.column(c) for c in ("histories", "following", "counts", "seen")]
    for i in range(batch.num_rows):
        row = [c[i].as_py() for c in columns]
        histories, following = (_unpacked(v, np.uint64) for v in row[:2])
        counts, seen = map(_unpacked, row[2:])
        listed = len(following) - len(seen)
        yield histories, following, counts, np.concatenate([vocabulary.counts[_places(following[:listed])], seen])


def fit_katz(texts: DataFrame, text: str = "text", frequent_words: int = FREQUENT_WORDS,
             frequent_pairs: int = FREQUENT_PAIRS) -> KatzModel:
    """Learn from all rows of ``texts``; a null text is empty, and no rows leave every word equally new.

    ``frequent_words`` and ``frequent_pairs`` bound what is broadcast; they don't change the model.
    """
    spark = texts.sparkSession
    rows = texts.select(F.lit(0).cast("long"), F.col(text))
    known = spark.sparkContext.broadcast(_vocabulary(rows, frequent_words))

    def listed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, histories, codes in _slices(batches, known.value):
            listed = codes < _HASHED
            yield from _pair_rows(known.value, *_counted_pairs(histories[listed], codes[listed]))

    def other_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, histories, codes in _slices(batches, known.value):
            other = codes >= _HASHED
            columns = _counted_pairs(histories[other], codes[other])
            bucket = _mixed(columns[1]) % np.uint64(known.value.n_buckets)
            yield from _batch("place histories following counts", [
                (b, *(_packed(c[at]) for c in columns)) for b, at in _by_bucket(bucket, known.value.n_buckets)])

    def with_word_counts(group: pa.Table) -> pa.Table:
        """All pairs that end in these words, so that their counts add up to the words' own."""
        histories, following = (_joined(group[c], np.uint64) for c in ("histories", "following"))
        counts = _joined(group["counts"])
        found, at = np.unique(following, return_inverse=True)
        seen = np.bincount(at, counts, len(found)).astype(np.int64)[at]
        order = np.argsort(histories)
        return pa.Table.from_batches(_pair_rows(known.value, *(c[order] for c in (histories, following, counts, seen))))

    def merge(group: pa.Table) -> pa.Table:
        """One row of a bucket's pairs, those that end in a listed word first."""
        merged = []
        own = pc.greater(pc.binary_length(group["seen"]), 0)
        for part in (group.filter(pc.invert(own)), group.filter(own)):
            histories, following = (_joined(part[c], np.uint64) for c in ("histories", "following"))
            keys, first, at = np.unique(_keys(histories, following), return_index=True, return_inverse=True)
            counts = np.bincount(at, _joined(part["counts"]), len(keys)).astype(np.int64)
            order = np.argsort(histories[first])
            first = first[order]
            merged.append((histories[first], following[first], counts[order], _joined(part["seen"])[first]
                           if merged else np.empty(0, np.int64)))
        row = (group["bucket"][0].as_py(), *(_packed(np.concatenate(c)) for c in zip(*merged)))
        return pa.Table.from_batches(_batch("bucket histories following counts seen", [row]))

    # The counts of words that aren't listed are met in one place first.
    others = rows.mapInArrow(other_pairs, "place long, histories binary, following binary, counts binary") \
        .groupBy("place").applyInArrow(with_word_counts, _PAIRS)
    with _small_batches(spark):
        pairs = store(rows.mapInArrow(listed_pairs, _PAIRS).union(others).groupBy("bucket").applyInArrow(merge, _PAIRS))
        weights = spark.sparkContext.broadcast(_fitted_weights(pairs, known))
    least = known.value.tokens / frequent_pairs  # so at most that many pairs are seen so often

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, gains, counts in _gains(batches, known.value, weights.value):
            often = counts >= least
            yield pa.RecordBatch.from_pydict({"key": keys[often], "gain": gains[often]})

    with _small_batches(spark):
        top = pairs.mapInArrow(frequent, "key long, gain double").toArrow()
    order = np.argsort(top["key"].to_numpy())
    return KatzModel(known, pairs, weights, spark.sparkContext.broadcast(
        (top["key"].to_numpy()[order], top["gain"].to_numpy()[order])))


def _vocabulary(rows: DataFrame, listed: int) -> Vocabulary:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(1).cast(pa.binary()).to_pylist():
                for found in words(value):
                    counts.update(found)
                counts[b""] += 1
                if len(counts) > 250_000:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], names=["word", "count"])

    every = store(rows.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count")))
    tokens, types, ends = every.agg(F.sum("count"), F.count("word"),
                                    F.sum(F.when(F.col("word") == END, F.col("count")))).first()
    top = every.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(listed).toArrow()
    places = {w.encode(): i for i, w in enumerate([*top["word"].to_pylist(), END], 1)}
    return Vocabulary(places, np.array([0, *top["count"].to_pylist(), ends or 0], np.int64), tokens or 0, types)


def _weights(kept: np.ndarray, covered: np.ndarray, counts: np.ndarray, unseen: float) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each history's back-off weight, and of what its seen pairs gain before their own counts and words.

    ``kept``: its discounted counts; ``covered``: the probability of the words
    seen after it by themselves; ``unseen``: that of a word never seen, which
    is always left.
    """
    # Where no pair gives anything up, unseen ones still get half an occurrence between them.
    left = np.maximum(1 - kept / counts, 0.5 / (counts + 0.5))
    weight = np.log10(left / np.maximum(1 - covered, unseen))
    return weight, np.log10((1 - left) / kept) - weight


def _history_sums(histories: np.ndarray, counts: np.ndarray, seen: np.ndarray, vocabulary: Vocabulary,
                  discounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct histories, where each entry's is among them, and what they keep, cover and count."""
    found, at = np.unique(histories, return_inverse=True)
    kept = discounts[np.minimum(counts, DISCOUNTED + 1)] * counts
    return found, at, *(np.bincount(at, v, len(found)).astype(float) for v in (kept, vocabulary.single(seen), counts))


def _fitted_weights(pairs: DataFrame, known: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounts by count, and the weights of listed histories by place."""

    def count_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0).to_pylist():
                found = np.bincount(np.minimum(_unpacked(row), DISCOUNTED + 2), minlength=DISCOUNTED + 3)
                yield pa.RecordBatch.from_pydict({"seen": np.arange(len(found)), "n": found})

    met = {r.seen: r.n for r in pairs.select("counts").mapInArrow(count_counts, "seen long, n long")
           .groupBy("seen").agg(F.sum("n").alias("n")).collect()}
    discounts = good_turing(met)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for histories, _, counts, seen in _stored(batch, known.value):
                listed = histories < _HASHED
                found, _, kept, covered, _ = _history_sums(histories[listed].view(np.int64), counts[listed],
                                                           seen[listed], known.value, discounts)
                yield pa.RecordBatch.from_pydict({"history": found, "kept": kept, "covered": covered})

    # A row for each history, of which there are as many as listed words.
    total = pairs.mapInArrow(sums, "history long, kept double, covered double") \
        .groupBy("history").agg(F.sum("kept").alias("kept"), F.sum("covered").alias("covered")).toArrow()
    counts = known.value.counts
    weight, gain = np.zeros(len(counts)), np.zeros(len(counts))
    at = total["history"].to_numpy()
    weight[at], gain[at] = _weights(total["kept"].to_numpy(), total["covered"].to_numpy(), counts[at],
                                    known.value.single(0))
    return discounts, weight, gain


def _gains(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, weights: tuple[np.ndarray, ...]
           ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(sorted keys, gains, counts) of each stored bucket: log10 of how much likelier pairs are than by backing off."""
    discounts, _, listed_gain = weights
    for batch in batches:
        for histories, following, counts, seen in _stored(batch, vocabulary):
            gain = listed_gain[_places(histories)]
            other = np.flatnonzero(histories >= _HASHED)
            _, at, *sums = _history_sums(histories[other], counts[other], seen[other], vocabulary, discounts)
            gain[other] = _weights(*sums, vocabulary.single(0))[1][at]
            gain += np.log10(discounts[np.minimum(counts, DISCOUNTED + 1)] * counts / vocabulary.single(seen))
            keys = _keys(histories, following).view(np.int64)
            order = np.argsort(keys)
            yield keys[order], gain[order], counts[order]


def good_turing(met: dict[int, int]) -> np.ndarray:
    """Share of its count that a pair keeps, by count up to ``DISCOUNTED + 1``; ``met``: number of pairs by count.

    Katz's formula; a count whose neighbours are too few to give a share
    between 0 and 1 gives up half an occurrence instead.
    """
    shares = np.ones(DISCOUNTED + 2)
    n = [met.get(r, 0) for r in range(DISCOUNTED + 2)]
    tail = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1
    for r in range(1, DISCOUNTED + 1):
        found = ((r + 1) * n[r + 1] / n[r] / r - tail) / (1 - tail) if n[r] and tail < 1 else 0
        shares[r] = found if 0 < found < 1 else (r - 0.5) / r
    return shares


def _found(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the table, and their values."""
    if not len(table[0]):
        return np.zeros(len(keys), bool), np.empty(0)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    hit = table[0][at] == keys
    return hit, table[1][at[hit]]


def score_texts(docs: DataFrame, model: KatzModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``) of each document.

    ``n_tokens`` counts words and one end; ``n_known`` those seen in training;
    ``base_score`` is the text's log10 probability by add-half word counts, and
    ``score`` by the model.  A null text is empty.  Rows that share an id, or
    have none, are scored as one document of all their texts.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text))
    known, weights, frequent = model.vocabulary, model.weights, model.frequent

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known of each document without looking anything up, and its other words."""
        counts = known.value.counts
        base = np.log10(known.value.single(counts))
        base[0] = 0
        for ids, lengths, histories, codes in _slices(batches, known.value):
            starts = np.cumsum(lengths) - lengths
            places, other = _places(codes), codes >= _HASHED
            more = weights.value[1][places]
            hit, gains = _found(_keys(histories, codes).view(np.int64), frequent.value)
            more[hit] += gains
            own = np.add.reduceat(base[places], starts)
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(other.astype(np.int64), starts))])
            seen = np.add.reduceat((counts[places] > 0).astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (ids, lengths, seen, own, own + np.add.reduceat(more, starts))),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[other].view(np.int64)))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "others"])

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (ids, lengths, histories, codes) in enumerate(_slices(batches, known.value), first):
            keys = _keys(histories, codes)
            rest = np.flatnonzero(~_found(keys.view(np.int64), frequent.value)[0])
            keys, ids = keys[rest], np.repeat(ids, lengths)[rest]
            bucket = known.value.buckets(histories[rest], codes[rest])
            yield from _batch("slice bucket ids asked", [
                (number, b, _packed(ids[at]), _packed(keys[at]))
                for b, at in _by_bucket(bucket, known.value.n_buckets)])

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        """What the pairs asked for gain, added up by document; pairs never seen gain nothing."""
        made = []
        for keys, gains, _ in _gains(iter(stored.to_batches()), known.value, weights.value):
            for number, ids, pairs in zip(*(asked[c].to_pylist() for c in ("slice", "ids", "asked"))):
                hit, values = _found(_unpacked(pairs), (keys, gains))
                here, at = np.unique(_unpacked(ids)[hit], return_inverse=True)
                if len(here):
                    made.append((number, _packed(here), _packed(np.bincount(at, values, len(here)))))
        columns = zip(*made) if made else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
                        names=["slice", "ids", "sums"])

    def gather(answers: pa.Table) -> pa.Table:
        """A row for each document of a slice, which no bucket's partial sums outnumber."""
        here, at = np.unique(_joined(answers["ids"]), return_inverse=True)
        sums = np.bincount(at, _joined(answers["sums"], np.float64), len(here)).astype(float)
        return pa.table({"doc_id": here, "score": sums})

    def other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts and back-off weights of words that aren't listed, all of whose pairs share a bucket."""
        for batch in batches:
            for histories, _, counts, seen in _stored(batch, known.value):
                other = histories >= _HASHED
                found, _, kept, covered, total = _history_sums(histories[other].view(np.int64), counts[other],
                                                               seen[other], known.value, weights.value[0])
                yield pa.RecordBatch.from_pydict({
                    "word": found, "count": total.astype(np.int64),
                    "weight": _weights(kept, covered, total, known.value.single(0))[0]})

    profiles = store(rows.mapInArrow(profile, "doc_id long, n_tokens long, n_known long, base_score double, "
                                              "score double, others array<long>"))
    asked = rows.mapInArrow(requests, "slice long, bucket long, ids binary, asked binary")
    answers = asked.groupBy("bucket").cogroup(model.pairs.groupBy("bucket")) \
        .applyInArrow(answer, "slice long, ids binary, sums binary")
    with _small_batches(docs.sparkSession):
        paired = store(answers.groupBy("slice").applyInArrow(gather, "doc_id long, score double"))
        learned = store(model.pairs.mapInArrow(other_words, "word long, count long, weight double"))

    listed = known.value
    count = F.coalesce("count", F.lit(0))
    base = F.log10((count + 0.5) / F.lit(float(listed.tokens + 0.5 * (listed.types + 1))))
    others = profiles.select("doc_id", F.explode("others").alias("word")).join(learned, "word", "left")
    zero, none = F.lit(0).cast("long"), F.lit(0.0)
    parts = profiles.drop("others") \
        .union(others.select("doc_id", zero, (count > 0).cast("long"), base, base + F.coalesce("weight", none))) \
        .union(paired.select("doc_id", zero, zero, none, "score"))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return parts.groupBy("doc_id").agg(*sums) \
        .withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))

"""Toxicity of whole texts: a small recurrent network reads overlapping windows of words.

Each word enters as two vectors: its own, and the mean of its character
n-grams', so unseen spellings resemble known ones.  Gated recurrent units read a
window in both directions, attention pools what they say, and one number comes
out.  A text is as toxic as its windows together say.  All is plain numpy, and
nothing depends on how texts are spread over tasks.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.columns import add_columns, store

WINDOW, STEP = 32, 24
"""Words in a window, and from one window's start to the next."""
TRAIN_ROWS, TRAIN_CHARS = 1200, 20_000
"""Labelled texts of each class that the network learns from at most, and the longest such text."""
EPOCHS = 4
ROWS = 1 << 16  # vectors for words, and as many for n-grams, picked by hash
SIZE, HIDDEN = 12, 12
GRAMS = (3, 4, 5)
MAX_KNOWN = 200_000
"""Words, about, whose vectors a worker keeps before it starts anew, which changes no result."""
_WORD = re.compile(r"\w{1,40}")
NOTHING = -10.0  # a window's number where there are no words
SUSPICION = 0.1
"""Probability from which a window counts towards the sum of a text's suspicious ones."""
_STRETCH = 4000  # windows of one text read at once


def words(text: str | None) -> Iterator[list[str]]:
    """Runs of letters, digits and underscores in lower case, very long ones in parts.

    They come in lists that together have all windows of the text, and no
    others; only texts of many thousand words have more than one.
    """
    text, at, most = (text or "").lower(), 0, _STRETCH * STEP + WINDOW - STEP
    while len(text) - at > most:
        found = list(islice(_WORD.finditer(text, at), most + 1))
        if len(found) <= most:
            break
        yield [m[0] for m in found[:most]]
        at = found[_STRETCH * STEP].start()
    yield _WORD.findall(text, at)


def _features(listed: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word; rows of all their character n-grams, and where each word's start."""
    own = np.fromiter((crc32(w.encode()) % ROWS for w in listed), np.int64, len(listed))
    marked = np.frombuffer("".join(f" {w} " for w in listed).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, listed), np.int64, len(listed)) + 2
    ends = np.repeat(np.cumsum(lengths), lengths)
    at, grams, of = np.arange(len(marked)), [], []
    mixed = np.zeros(len(marked), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        mixed = mixed[:len(marked) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + marked[n - 1:]
        if n in GRAMS:
            inside = np.flatnonzero(at[:len(mixed)] + n <= ends[:len(mixed)])
            rows = mixed[inside] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)
            grams.append(rows.astype(np.int64) % ROWS)
            of.append(inside)
    order = np.argsort(np.concatenate(of), kind="stable")
    starts = np.searchsorted(np.concatenate(of)[order], np.append(0, np.cumsum(lengths))[:-1])
    return own, np.concatenate(grams)[order], starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def cut_windows(numbers: np.ndarray) -> np.ndarray:
    """Rows of ``WINDOW`` word numbers that cover the text; -1 fills the last."""
    count = 1 + max(0, -(-(len(numbers) - WINDOW) // STEP))
    padded = np.full((count - 1) * STEP + WINDOW, -1, np.int64)
    padded[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


class Network:
    """Parameters, and the steps that read windows and learn from them."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)

        def some(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        self.tables = {"word": some(ROWS, SIZE, scale=0.1), "gram": some(ROWS, SIZE, scale=0.1)}
        self.dense = {}
        for way in ("ahead", "back"):
            self.dense |= {f"{way}_in": some(2 * SIZE, 3 * HIDDEN, scale=0.3),
                           f"{way}_state": some(HIDDEN, 3 * HIDDEN, scale=0.2),
                           f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
        self.dense |= {"look": some(2 * HIDDEN, scale=0.3), "out": some(2 * HIDDEN, scale=0.3),
                       "out_bias": np.float32([-3])}
        self.readout = np.array([0.0, 1.0, 1.0, 0.0])

    def vectors(self, own: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sizes = np.diff(np.append(starts, len(grams)))
        means = np.add.reduceat(self.tables["gram"][grams], starts) / sizes[:, None]
        return np.concatenate((self.tables["word"][own], means * 3), 1).astype(np.float32)

    def read(self, vectors: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """One number for each window; ``windows`` index ``vectors``, -1 where there is no word."""
        p, there = self.dense, (windows >= 0).T[:, :, None]
        states, held = np.zeros((WINDOW, len(windows), 2 * HIDDEN), np.float32), {}
        for way, half in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            inputs = np.concatenate((vectors @ p[f"{way}_in"] + p[f"{way}_bias"], np.zeros((1, 3 * HIDDEN), np.float32)))
            state, steps = np.zeros((len(windows), HIDDEN), np.float32), []
            recur = p[f"{way}_state"]
            for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
                put, past = inputs[windows[:, t]], state @ recur
                gates = _sigmoid(put[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
                reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(put[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
                moved = np.where(there[t], update * state + (1 - update) * new, state)
                if keep:
                    steps.append((t, state, reset, update, new, past[:, 2 * HIDDEN:]))
                state = moved
                states[t, :, half] = state
            held[way] = steps
        heat = np.where(there[:, :, 0], states @ p["look"], -1e9)
        heat = np.exp(heat - heat.max(0))
        share = heat / heat.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ p["out"] + p["out_bias"][0], {"states": states, "share": share, "pooled": pooled, **held}

    def gradients(self, vectors: np.ndarray, windows: np.ndarray, held: dict,
                  error: np.ndarray) -> tuple[dict, np.ndarray]:
        """Slopes of the loss by each dense parameter and by ``vectors``, given those by each window's number."""
        p, there = self.dense, (windows >= 0).T[:, :, None]
        states, share, error = held["states"], held["share"], error.astype(np.float32)
        slopes = {"out": held["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * p["out"]
        told = np.einsum("tbh,bh->tb", states, by_pooled)
        by_heat = share * (told - (share * told).sum(0))
        slopes["look"] = np.einsum("tb,tbh->h", by_heat, states)
        by_states = share[:, :, None] * by_pooled + by_heat[:, :, None] * p["look"]
        by_vectors = np.zeros_like(vectors)
        for way, half in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            recur, by_recur = p[f"{way}_state"], np.zeros_like(p[f"{way}_state"])
            by_inputs = np.zeros((len(vectors) + 1, 3 * HIDDEN), np.float32)
            flow = np.zeros((len(windows), HIDDEN), np.float32)
            puts = []
            for t, state, reset, update, new, past in reversed(held[way]):
                flow = flow + by_states[t, :, half]
                live = flow * there[t]
                by_new = live * (1 - update) * (1 - new * new)
                by_update = live * (state - new) * update * (1 - update)
                by_reset = by_new * past * reset * (1 - reset)
                by_past = np.concatenate((by_reset, by_update, by_new * reset), 1)
                puts.append((windows[:, t], np.concatenate((by_reset, by_update, by_new), 1)))
                by_recur += state.T @ by_past
                flow = np.where(there[t], live * update, flow) + by_past @ recur.T
            _add_rows(by_inputs, np.concatenate([w for w, _ in puts]), np.concatenate([g for _, g in puts]))
            by_inputs = by_inputs[:-1]
            slopes |= {f"{way}_state": by_recur, f"{way}_in": vectors.T @ by_inputs, f"{way}_bias": by_inputs.sum(0)}
            by_vectors += by_inputs @ p[f"{way}_in"].T
        return slopes, by_vectors


def _add_rows(into: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row; a row may come several times."""
    order = np.argsort(rows, kind="stable")
    found, starts = np.unique(rows[order], return_index=True)
    into[found] += np.add.reduceat(values[order], starts)


class Learner:
    """Takes a network's parameters down the slopes: moments for the dense ones, summed squares for the tables."""

    def __init__(self, network: Network, rate: float = 0.01, table_rate: float = 0.1):
        self.network, self.rate, self.table_rate, self.steps = network, rate, table_rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.dense.items()}
        self.squares = {k: np.full(len(v), 1e-6, np.float32) for k, v in network.tables.items()}

    def step(self, slopes: dict, own: np.ndarray, grams: np.ndarray, starts: np.ndarray, by_vectors: np.ndarray) -> None:
        self.steps += 1
        for name, slope in slopes.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            scale = np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
            self.network.dense[name] -= self.rate * scale * mean / (np.sqrt(square) + 1e-8)
        sizes = np.diff(np.append(starts, len(grams)))
        self._rows("word", own, by_vectors[:, :SIZE])
        self._rows("gram", grams, np.repeat(by_vectors[:, SIZE:] * 3 / sizes[:, None], sizes, 0))

    def _rows(self, table: str, rows: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        found, starts = np.unique(rows[order], return_index=True)
        total = np.add.reduceat(slopes[order], starts)
        self.squares[table][found] += (total * total).mean(1)
        self.network.tables[table][found] -= self.table_rate * total / np.sqrt(self.squares[table][found])[:, None]


class Reader:
    """Reads texts with a network and remembers the vectors of words it has met."""

    def __init__(self, network: Network):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.vectors = Numbers(), np.empty((0, 2 * SIZE), np.float32)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(_evidence(self.sums(texts)) @ self.network.readout)

    def sums(self, texts: list[str | None]) -> np.ndarray:
        """Of each text's windows: the largest number, the sum of clear suspicions, and how many there are."""
        sums, waiting, of, size = np.tile((NOTHING, 0.0, 0.0), (len(texts), 1)), [], [], 0
        for i, text in enumerate(texts):
            for listed in words(text):
                if listed:
                    waiting.append(cut_windows(np.fromiter(map(self.numbers.__getitem__, listed), np.int64, len(listed))))
                    of.append(i)
                    size += len(waiting[-1])
                if size >= _STRETCH:
                    self._read(waiting, of, sums)
                    waiting, of, size = [], [], 0
        self._read(waiting, of, sums)
        return sums

    def _read(self, waiting: list[np.ndarray], of: list[int], sums: np.ndarray) -> None:
        if not waiting:
            return
        new = list(islice(self.numbers, len(self.vectors), None))
        if new:
            self.vectors = np.concatenate((self.vectors, self.network.vectors(*_features(new))))
        windows = np.concatenate(waiting)
        used, local = np.unique(np.append(-1, windows), return_inverse=True)
        found, _ = self.network.read(self.vectors[used[1:]], local[1:].reshape(windows.shape) - 1)
        texts = np.repeat(of, [len(w) for w in waiting])
        toxic = _sigmoid(found.astype(float))
        np.maximum.at(sums[:, 0], texts, found)
        np.add.at(sums[:, 1], texts, np.where(toxic > SUSPICION, toxic, 0))
        np.add.at(sums[:, 2], texts, 1)
        if len(self.numbers) > MAX_KNOWN:
            self._forget()


class Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def train(texts: list[str], labels: list[int], shares: tuple[float, float] = (1, 1), epochs: int = EPOCHS,
          seed: int = 0, batch: int = 256) -> Network:
    """Learn from whole texts which of their windows are toxic.

    A text counts as toxic if any of its windows is, so the windows of a clean
    text are all told to be clean, and those of a toxic one share the blame by
    how toxic they already look.  Every fifth text is set aside to learn how
    much evidence makes a toxic text; ``shares`` says how often clean and toxic
    texts occur, however many of each are given.
    """
    network, draw = Network(seed), np.random.default_rng(seed)
    learner, numbers, wanted = Learner(network), Numbers(), np.array(labels, int)
    windows = [cut_windows(np.array([numbers[w] for part in words(t) for w in part], np.int64)) for t in texts]
    listed, aside = list(numbers), np.arange(len(texts)) % 5 == 0
    for _ in range(epochs):
        order = draw.permutation(np.flatnonzero(~aside))
        ends = np.cumsum([len(windows[i]) for i in order]) // batch
        for part in np.split(order, np.flatnonzero(np.diff(ends)) + 1):
            if len(part):
                _learn(network, learner, [windows[i] for i in part], wanted[part], listed)
    if len(texts):
        seen, wanted = _evidence(Reader(network).sums([t for t, a in zip(texts, aside) if a])), wanted[aside]
        weights = np.array(shares)[wanted] / np.maximum(np.bincount(wanted, minlength=2), 1)[wanted]
        network.readout = _fit_readout(seen, wanted, weights * len(seen) / weights.sum())
    return network


def _learn(network: Network, learner: Learner, windows: list[np.ndarray], wanted: np.ndarray, listed: list[str]) -> None:
    stacked = np.concatenate(windows)
    used, local = np.unique(np.append(-1, stacked), return_inverse=True)
    if len(used) == 1:
        return
    features = _features([listed[i] for i in used[1:]])
    vectors, local = network.vectors(*features), local[1:].reshape(stacked.shape) - 1
    numbers, held = network.read(vectors, local, keep=True)
    toxic, of = _sigmoid(numbers.astype(float)), np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    some = -np.expm1(np.bincount(of, np.log1p(-np.minimum(toxic, 1 - 1e-7)), len(windows)))
    error = toxic * ((some - wanted) / np.maximum(some, 1e-7))[of] / len(windows) * 16
    slopes, by_vectors = network.gradients(vectors, local, held, np.clip(error, -1, 1))
    learner.step(slopes, *features, by_vectors)


def _evidence(sums: np.ndarray) -> np.ndarray:
    """What the readout sees of each text.  Windows that are hardly suspicious don't add up, however many there are."""
    return np.stack((np.ones(len(sums)), sums[:, 0], np.log(sums[:, 1] + SUSPICION), np.log(np.maximum(sums[:, 2], 1))), 1)


def _fit_readout(seen: np.ndarray, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, held a little towards zero."""
    out, hold = np.zeros(seen.shape[1]), 0.1 * np.eye(seen.shape[1])
    for _ in range(30):
        guess = _sigmoid(seen @ out)
        slope = seen.T @ (weights * (guess - wanted)) + hold @ out
        out -= np.linalg.solve((seen.T * (weights * guess * (1 - guess))) @ seen + hold, slope)
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, doc_id: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> Broadcast:
    """Train a network on labelled documents: ``labels`` has ``doc_id`` and ``label`` (0 or 1).

    At most ``rows`` documents of each class, picked by a hash of their id, and
    only those of up to ``TRAIN_CHARS`` characters are used, all in one task.
    Missing labels are left out.  Without labels of both classes every text
    gets the same score, or nearly so.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)")
    totals = dict(known.groupBy("label").count().collect())
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(rows) for c in (0, 1)]
    # At most twice ``rows`` ids are sent to all tasks.
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")) \
        .where(F.length("text") <= TRAIN_CHARS).join(F.broadcast(picked[0].union(picked[1])), "id")
    shares = totals.get(0, 1), totals.get(1, 1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = sorted({(crc32(str(row["id"]).encode()), row["id"], row["text"], row["label"])
                        for batch in batches for row in batch.to_pylist()})
        network = train([g[2] for g in given], [g[3] for g in given], shares)
        yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(network)]})

    trained = store(sample.repartition(1).mapInArrow(learn, "network binary")).first()
    return spark.sparkContext.broadcast(pickle.loads(trained["network"]) if trained else Network())


def score_toxicity(docs: DataFrame, model: Broadcast, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic; a missing text is empty and has a low score too."""
    readers: list[Reader] = []

    def scored(texts: list[str | None]) -> list[np.ndarray]:
        if not readers:
            readers.append(Reader(model.value))
        return [pa.array(readers[0].scores(texts))]

    return add_columns(docs, [text], "score double", scored, keep, max_bytes=4 << 20)

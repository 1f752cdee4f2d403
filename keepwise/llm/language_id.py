"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.columns import add_columns, slices

BUCKETS = 1 << 17
LONGEST = 3
SLICE_BYTES = 1 << 20
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a blank."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letter, points, 32).astype(np.uint32)


def gram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the lower-cased text's 1- to 3-grams of letters and single blanks; empty if it has no letter."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 2:
        return np.empty(0, np.int64)
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        mixed = (mixed[:len(codes) - n + 1] ^ codes[n - 1:]) * np.uint32(2654435761)
        mixed ^= mixed >> np.uint32(15)
        found.append(mixed)
    return np.concatenate(found).astype(np.int64) & (BUCKETS - 1)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  max_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Learn (languages, log-probability matrix) from about ``max_rows`` rows, picked by a hash of their text.

    Below that number every row is used; rows without a text or language are
    passed over.  The matrix has a row for each language and a column for each
    bucket, then one for the prior, so its size follows the number of
    languages, not of documents.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    share = min(1.0, max_rows / max(rows.count(), 1))
    picked = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_003)) < share * 1_000_003) \
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches):
        for batch in batches:
            for part in slices(batch, [0], SLICE_BYTES):
                totals: dict[str, np.ndarray] = {}
                for value, name in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    counts = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    counts[:BUCKETS] += np.bincount(gram_buckets(value), minlength=BUCKETS)
                    counts[BUCKETS] += 1
                for name, counts in totals.items():
                    used = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used)), "bucket": used,
                                                      "n": counts[used]})

    found = picked.mapInArrow(count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.zeros((len(languages), BUCKETS + 1))
    at = {name: i for i, name in enumerate(languages)}
    counts[[at[x] for x in found["lang"].to_pylist()], found["bucket"].to_numpy()] = found["n"].to_numpy()
    grams = counts[:, :BUCKETS] + 0.1
    prior = counts[:, BUCKETS:]
    with np.errstate(divide="ignore"):
        return languages, np.hstack([np.log(grams / grams.sum(1, keepdims=True)),
                                     np.log(prior / max(prior.sum(), 1))]).astype(np.float32)


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language, from the whole text alone.

    A null text, one without a letter, and any text under a model that has
    learned no language give ``und`` and 0.  Of equally likely languages the
    first in the alphabet wins.
    """
    languages, matrix = model
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def score(texts: list) -> list[list]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        grams = {i: g for i, t in enumerate(texts) if len(g := gram_buckets(t))} if languages else {}
        if grams:
            every, starts = np.concatenate(list(grams.values())), np.cumsum([0, *map(len, grams.values())])[:-1]
            likely = np.stack([np.add.reduceat(row[every], starts, dtype=np.float64) + row[BUCKETS]
                               for row in shared.value], axis=1)
            odds = np.exp(likely - likely.max(1, keepdims=True))
            for i, best, p in zip(grams, likely.argmax(1), odds.max(1) / odds.sum(1)):
                names[i], scores[i] = languages[best], float(p)
        return [names, scores]

    return add_columns(docs, [text], "lang_pred string, score double", score, keep, SLICE_BYTES)

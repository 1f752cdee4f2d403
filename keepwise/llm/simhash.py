"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search."""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.columns import add_columns, store
from keepwise.llm.components import connected_components

BITS = 64
SAMPLE_ROWS = 20_000
"""Fingerprints, at most, from which bit groups and thresholds are planned.  The plan sets the cost, not the links."""
CROWD = 200
"""Fingerprints that may share one probe key and still be compared pair by pair."""


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash`` (long): a bit is set where over half of the text's shingle hashes set it.

    Words are runs of anything but ASCII blanks, with A-Z lowered; shingles of
    ``shingle`` words are hashed by XXH64 with seed 42, repeats included.  A
    shorter text is one shingle; a null or blank text has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    def one(value: str | None) -> int:
        words = (value or "").encode().lower().split()
        if not words:
            return 0
        n = max(1, len(words) - shingle + 1)
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
            else [b" ".join(words)]
        hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(42)), np.uint64, n).view(np.uint8).reshape(-1, 8)
        votes = sum(np.unpackbits(hashes[i:i + 65536], axis=1, bitorder="little").sum(0, dtype=np.int64)
                    for i in range(0, n, 65536))
        return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])

    return add_columns(docs, [text], "simhash long", lambda texts: [[one(t) for t in texts]], keep)


def plan_probes(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Split the 64 bits into groups, each with the bit distance at which it is probed (-1: not at all).

    Two fingerprints within ``max_bits`` are within the threshold of at least
    one of ``m`` groups whenever the thresholds add up to ``max_bits - m + 1``.
    Bits that vary together share a group.  For each ``m``, dynamic programming
    shares the thresholds out so that the probe keys and the candidates
    expected from the sample cost least.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(0) if len(bits) else np.zeros((1, BITS))
    norm = np.sqrt((spread ** 2).sum(0)) + 1e-9
    together = np.abs(spread.T @ spread) / np.outer(norm, norm)
    np.fill_diagonal(together, 0)
    best = None
    for m in range(2, max_bits + 3):
        groups, free = [], set(range(BITS))
        for k in range(m):
            group = [max(free, key=lambda b: (together[b, sorted(free)].sum(), -b))]
            free.discard(group[0])
            while len(group) < BITS // m + (k < BITS % m):
                group.append(max(free, key=lambda b: (together[b, group].sum(), -b)))
                free.discard(group[-1])
            groups.append(sorted(group))
        # Least cost of the groups so far for each sum of their thresholds.
        sums = {0: (0.0, [])}
        for group in groups:
            cost = {t: _probe_cost(sample, total, group, t) for t in range(-1, max_bits + 1)}
            sums = _cheapest((s + t, c + cost[t], [*ts, t]) for s, (c, ts) in sums.items() for t in cost)
        found = sums.get(max_bits - m + 1)
        if found and (best is None or found[0] < best[0]):
            best = (found[0], list(zip(groups, found[1])))
    return best[1]


def _cheapest(options) -> dict[int, tuple[float, list[int]]]:
    best: dict[int, tuple[float, list[int]]] = {}
    for total, cost, thresholds in options:
        if total not in best or cost < best[total][0]:
            best[total] = (cost, thresholds)
    return best


def _probe_cost(sample: np.ndarray, total: int, group: list[int], threshold: int) -> float:
    """Probe keys and candidate pairs expected among ``total`` fingerprints."""
    if threshold < 0:
        return 0.0
    if comb(len(group), threshold) > 600:
        return float("inf")
    pairs = 0
    for mask in _masks(group, threshold):
        counts = np.unique(sample & np.int64(mask), return_counts=True)[1].astype(float)
        pairs += (counts * (counts - 1) / 2).sum()
    return total * comb(len(group), threshold) + pairs * (total / max(len(sample), 1)) ** 2


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _masks(group: list[int], threshold: int) -> list[int]:
    """The group's bits without each choice of ``threshold`` bits: values that near agree under one of them."""
    return [_signed(sum(1 << b for b in group if b not in out)) for out in combinations(group, threshold)]


def link_fingerprints(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that join all ``nodes`` (``simhash``, ``node``; distinct) within ``max_bits`` bits.

    Fingerprints meet under the probe keys of :func:`plan_probes` and are then
    compared.  Where more than ``CROWD`` share a key they aren't paired: each
    one is filed under all values within half the distance, where only a few
    can meet, all of them within the whole distance, and those are linked to
    one of them.  So no link between components is lost and no group's pairs
    are spelled out.
    """
    total = nodes.count()
    share = min(1.0, 0.8 * SAMPLE_ROWS / max(total, 1))
    picked = nodes.where(F.pmod(F.xxhash64("simhash"), F.lit(1_000_003)) < share * 1_000_003) \
        .select("simhash").limit(SAMPLE_ROWS).toPandas()["simhash"].to_numpy(np.int64)
    keys = [F.struct(F.lit(i).alias("probe"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("key"))
            for i, mask in enumerate(m for group, t in plan_probes(picked, total, max_bits) if t >= 0
                                     for m in _masks(group, t))]
    filed = nodes.select("simhash", "node", F.inline(F.array(*keys)))
    shared = store(filed.groupBy("probe", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = store(filed.join(shared, ["probe", "key"]))

    few = met.where(F.col("n") <= CROWD).drop("n")
    other = few.select("probe", "key", F.col("simhash").alias("simhash_b"), F.col("node").alias("b"))
    near = (F.col("node") < F.col("b")) & (F.bit_count(F.col("simhash").bitwiseXOR(F.col("simhash_b"))) <= max_bits)
    pairs = few.join(other, ["probe", "key"]).where(near).select(F.col("node").alias("a"), "b")

    inner, outer = max_bits // 2, (max_bits + 1) // 2
    flips = [F.struct(F.lit(_signed(sum(1 << b for b in bits))).alias("flip"), F.lit(n <= inner).alias("inner"))
             for n in range(outer + 1) for bits in combinations(range(BITS), n)]
    crowded = met.where(F.col("n") > CROWD).select("simhash", "node").distinct()
    around = crowded.select("node", "simhash", F.inline(F.array(*flips))) \
        .groupBy(F.col("simhash").bitwiseXOR(F.col("flip")).alias("centre")) \
        .agg(F.min(F.when(F.col("inner"), F.col("node"))).alias("a"), F.collect_set("node").alias("members")) \
        .where(F.size("members") > 1).select("a", F.explode("members").alias("b")).where("a <> b")
    return pairs.union(around)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """(``doc_id``, ``simhash``, ``component_id``) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links lead to, itself
    included.  Rows with equal texts, and blank or null texts, link like any
    others.  A row without an id takes its group's component, which is null
    if no row there has an id.  An empty table gives an empty result.
    """
    prints = store(add_fingerprints(docs, text, shingle, keep=[doc_id])
                   .select(F.col(doc_id).alias("doc_id"), "simhash"))
    nodes = store(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")))
    roots = connected_components(link_fingerprints(nodes.where("node is not null"), max_bits))
    found = store(nodes.join(roots, "node", "left")
                  .select("simhash", F.coalesce("root", "node").alias("component_id")))
    return prints.join(found, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """One row of each group of near copies in ``docs``: that of the smallest id, or any where none has an id.

    Every row counts by itself, so repeats of a row go, while rows that share
    an id but not their text stay.  Columns are unchanged.
    """
    # The row key has to be stored, as another read of ``docs`` may number its rows in another way.
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows, "_row", text, shingle, max_bits).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "_row")
    first = groups.join(rows.select("_row", doc_id), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)

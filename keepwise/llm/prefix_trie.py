"""Prefix tree of branched conversations, built from fingerprints instead of the texts they stand for.

A stored conversation may be a branch: it opens with the first turns of a base
conversation and goes on with its own.  The tree shows which openings are
shared, by how many, and how much text a cache of shared prefixes would save.

A sequence of turns has the fingerprint ``sum of t(i) * B**i`` modulo a prime,
for turn hashes ``t`` and positions ``i``.  Fingerprints of two parts combine
into that of the whole, so a branch's fingerprints follow from those of the
base's head and of its own turns, and no rebuilt text is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.llm.columns import store

PRIME = (1 << 31) - 1
_LANE = 31  # two fingerprints of 31 bits share a long
MAX_HEAD = 8
"""Turns that a branch may take over from its base at most."""
_STRETCH = 4096  # depths that one running sum covers
_PIECE = 1 << 20  # characters of an id list that one row holds, about
_KEY = ["depth", "prefix", "turn"]


def prefix_tree(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """A row for each distinct opening of the rebuilt conversations of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation
    is rebuilt from the first ``head`` turns (0 to ``MAX_HEAD``) of conversation
    ``base`` and its own turns after the first ``head``; both are expressions
    over ``conv_id``.  A base that is too short gives all its turns, and one
    that doesn't exist gives none.

    Returns, as long: ``conv_id`` (smallest member), ``depth`` (number of
    turns; the root has 0), ``parent_conv_id``, ``n_convs`` (rebuilt
    conversations that open this way), ``n_children``, ``n_leaves`` (openings
    below, or this one, that nothing continues) and ``saved_tokens`` (bytes of
    last texts that all members but one share, over everything below); and
    ``ends_sha256``, the digest of the comma-joined ids of conversations that
    end here.

    Turns are ordered by ``turn`` (missing first), then role and text; repeated
    rows are turns of their own; a missing role or text is empty.  Rows without
    a ``conv_id`` are left out; no rows give no tree.

    Equal fingerprints are not trusted: all members of an opening must agree on
    their last two turns, by the stored digests of role and text, which with
    the openings above them shows that they agree on every turn.  Should two
    openings ever share a fingerprint, all are worked out anew with another
    ``B``.
    """
    for attempt in count():
        members = store(_memberships(_fingerprints(_ordered(turns), attempt), base, head, attempt))
        nodes = store(members.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("bytes").alias("bytes"),
            F.first("before").alias("before"), F.min("turn_before").alias("turn_before"),
            (F.min("turn_before") == F.max("turn_before")).alias("agree")))
        if nodes.where(~F.col("agree")).isEmpty():
            return _described(nodes, members)


def _ordered(turns: DataFrame) -> DataFrame:
    """(``part``, ``conv_id``, ``digest``, ``bytes``) in the order of conversations and turns.

    The ranges that the rows are dealt into cut long conversations, and the
    running number keeps even equal rows apart.  The result must be used as it
    is: stored and read again, its parts would be mixed.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), role.alias("role"),
        text.alias("text"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", F.col("at").asc_nulls_first(), "role", "text", "row"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv_id", F.unhex(F.sha2(named, 256)).alias("digest"),
        F.octet_length("text").cast("long").alias("bytes"))


def _bases(attempt: int) -> tuple[int, int]:
    return 1_103_515_245 + 7919 * attempt, 1_664_525_013 + 6101 * attempt


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    out, left, square = np.ones(len(exponents), np.int64), exponents.copy(), base % PRIME
    while left.any():
        out = np.where(left & 1, out * square % PRIME, out)
        left, square = left >> 1, square * square % PRIME
    return out


def _fingerprints(ordered: DataFrame, attempt: int) -> DataFrame:
    """(``conv_id``, ``at``, ``prefix``, ``before``, ``turn``, ``turn_before``, ``bytes``) of each original turn.

    ``at`` counts a conversation's turns from 1; ``prefix`` is the fingerprint
    up to this turn and ``before`` the one without it.  ``turn`` refers to the
    turn's role and text by a part of their digest that fingerprints don't use.
    """
    bases = _bases(attempt)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, length, sums, turn = None, 0, [0, 0], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch["conv_id"].to_numpy()
            first = np.append(True, conv[1:] != conv[:-1])
            starts, of = np.flatnonzero(first), np.cumsum(first) - 1
            goes_on = (of == 0) & (conv[0] == last)
            at = np.arange(1, len(conv) + 1) - starts[of] + np.where(goes_on, length, 0)
            digests = np.frombuffer(b"".join(batch["digest"].to_pylist()), "<i8").reshape(len(conv), -1)
            words = digests.view("<u4")
            prefix, before = np.zeros(len(conv), np.int64), np.zeros(len(conv), np.int64)
            for lane, base in enumerate(bases):
                terms = words[:, lane].astype(np.int64) % PRIME * _powers(base, at) % PRIME
                running = np.cumsum(terms)
                value = (running - (running - terms)[starts][of] + np.where(goes_on, sums[lane], 0)) % PRIME
                prefix = prefix << _LANE | value
                before = before << _LANE | (value - terms) % PRIME
                sums[lane] = int(value[-1])
            turns = digests[:, 1]
            previous = np.where(at == 1, 0, np.append(turn, turns[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["conv_id"], *map(pa.array, (at, prefix, before, turns, previous)), batch["bytes"]],
                names=["part", "conv_id", "at", "prefix", "before", "turn", "turn_before", "bytes"])
            last, length, turn = conv[-1], int(at[-1]), turns[-1]

    found = store(ordered.mapInArrow(
        run, "part int, conv_id long, at long, prefix long, before long, turn long, turn_before long, bytes long"))
    carried = _carried(found, bases)
    shifted = found.join(F.broadcast(carried), ["part", "conv_id"], "left")
    follows = F.col("turns").isNotNull()

    def after(name: str) -> Column:
        return F.when(follows, _joined(F.col("carry"), F.col("factor"), F.col(name))).otherwise(F.col(name))

    return store(shifted.select(
        "conv_id", (F.col("at") + F.coalesce("turns", F.lit(0))).alias("at"), after("prefix").alias("prefix"),
        after("before").alias("before"), "turn",
        F.when(follows & (F.col("at") == 1), F.col("last_turn")).otherwise(F.col("turn_before")).alias("turn_before"),
        "bytes"))


def _carried(found: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """What came before, for each conversation that goes on from an earlier part: at most one row for each part."""
    edges = found.groupBy("part").agg(F.array(F.min("conv_id"), F.max("conv_id")).alias("ids")) \
        .select(F.explode("ids").alias("conv_id")).distinct()
    ends = found.join(F.broadcast(edges), "conv_id").groupBy("conv_id", "part") \
        .agg(F.max(F.struct("at", "prefix", "turn")).alias("end")).orderBy("conv_id", "part").collect()
    rows, conv = [], None
    for piece in ends:
        if piece["conv_id"] != conv:
            conv, turns, lanes = piece["conv_id"], 0, (0, 0)
        else:
            rows.append((piece["part"], conv, turns, _packed(lanes), _packed(powers), turn))
        here = piece["end"]
        factor = [pow(b, turns, PRIME) for b in bases]
        lanes = tuple((s + f * v) % PRIME for s, f, v in zip(lanes, factor, _lanes(here["prefix"])))
        turns, turn = turns + here["at"], here["turn"]
        powers = [pow(b, turns, PRIME) for b in bases]
    return found.sparkSession.createDataFrame(
        rows, "part int, conv_id long, turns long, carry long, factor long, last_turn long")


def _lanes(packed: int) -> tuple[int, int]:
    return packed >> _LANE, packed & PRIME


def _packed(lanes: tuple[int, int] | list[int]) -> int:
    return lanes[0] << _LANE | lanes[1]


def _joined(head: Column, factor: Column, rest: Column, skipped: Column | None = None) -> Column:
    """Fingerprint of ``head`` followed by ``rest`` without its start ``skipped``, moved by ``factor``."""

    def lane(cut) -> Column:
        value = cut(rest) if skipped is None else cut(rest) - cut(skipped) + PRIME
        return (cut(head) + value % PRIME * cut(factor)) % PRIME

    high = lane(lambda c: F.shiftright(c, _LANE))
    return F.shiftleft(high, _LANE).bitwiseOR(lane(lambda c: c.bitwiseAND(F.lit(PRIME))))


def _memberships(turns: DataFrame, base: Column, head: Column, attempt: int) -> DataFrame:
    """A row for each rebuilt conversation and depth, with the opening's key; ``last`` marks where it ends."""
    state = F.struct("at", "prefix", "before", "turn", "turn_before", "bytes")
    convs = store(turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("at") <= MAX_HEAD, state))).alias("head"), F.max("at").alias("turns")))
    others = convs.select(F.col("conv_id").alias("base"), F.col("head").alias("base_head"))
    taken = F.coalesce(F.slice("base_head", F.lit(1), F.col("skip")), F.array().cast(convs.schema["head"].dataType))
    # A base shorter than the turns skipped moves a branch's own turns towards the start: powers of 1 / B.
    moves = F.array(*[F.lit(_packed([pow(b, -n, PRIME) for b in _bases(attempt)])) for n in range(MAX_HEAD + 1)])
    end = F.get("taken", F.size("taken") - 1)
    own = F.get("head", F.least(F.col("skip"), F.size("head")) - 1)
    zero = F.lit(0).cast("long")
    plans = store(convs.withColumn("base", base.cast("long")).withColumn("skip", head.cast("int"))
                  .join(others, "base", "left").withColumn("taken", taken)
                  .select("conv_id", "skip", "taken", F.greatest(F.col("turns") - F.col("skip"), F.lit(0)).alias("own"),
                          F.size("taken").alias("kept"),
                          F.coalesce(end["prefix"], zero).alias("joint"),
                          F.coalesce(end["turn"], zero).alias("joint_turn"),
                          F.coalesce(own["prefix"], zero).alias("skipped"),
                          F.element_at(moves, F.col("skip") - F.size("taken") + 1).alias("factor")))
    ends = F.col("kept") + F.col("own")
    roots = plans.select("conv_id", *[zero.alias(c) for c in (*_KEY, "before", "turn_before", "bytes")],
                         (ends == 0).alias("last"))
    heads = plans.select("conv_id", ends.alias("ends"), F.inline("taken")).select(
        "conv_id", "at", "prefix", "turn", "before", "turn_before", "bytes", F.col("at") == F.col("ends"))
    depth = F.col("at") - F.col("skip") + F.col("kept")
    rests = turns.join(plans.drop("taken"), "conv_id").where(F.col("at") > F.col("skip")).select(
        "conv_id", depth, _joined(F.col("joint"), F.col("factor"), F.col("prefix"), F.col("skipped")), "turn",
        _joined(F.col("joint"), F.col("factor"), F.col("before"), F.col("skipped")),
        F.when(F.col("at") == F.col("skip") + 1, F.col("joint_turn")).otherwise(F.col("turn_before")), "bytes",
        depth == ends)
    return roots.union(heads).union(rests)


def _described(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Parents, children and sums over everything below each opening.

    Each opening counts for its smallest member, which so owns one stretch of
    its path, down to its end.  Of an opening's members, only the smallest owns
    anything above or at it.  The sum below is thus that of all that its
    members own, less what the smallest owns above: no level-by-level passes.
    """
    above = nodes.select(F.col("depth") + 1, F.col("prefix"), F.col("turn"), F.col("conv_id").alias("parent_conv_id")) \
        .toDF("depth", "before", "turn_before", "parent_conv_id")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("prefix"),
                                                F.col("turn_before").alias("turn")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    shared = (F.col("n_convs") - 1) * F.col("bytes")
    known = store(nodes.join(children, _KEY, "left").join(above, ["depth", "before", "turn_before"], "left")
                  .select(*_KEY, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0))
                          .alias("n_children"), shared.alias("shared"), F.floor(F.col("depth") / _STRETCH).alias("stretch")))
    stretches = known.groupBy("conv_id", "stretch").agg(F.sum("shared").alias("shared"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    so_far = stretches.select("conv_id", "stretch", F.coalesce(F.sum("shared").over(earlier), F.lit(0)).alias("so_far"))
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = known.withColumn("over", F.coalesce(F.sum("shared").over(within), F.lit(0))) \
        .join(so_far, ["conv_id", "stretch"])
    owned = known.groupBy("conv_id").agg(F.sum("shared").alias("owned"),
                                         F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    below = members.select(*_KEY, "conv_id").join(owned, "conv_id").groupBy(*_KEY) \
        .agg(F.sum("owned").alias("below"), F.sum("leaves").alias("n_leaves"))
    return placed.join(below, _KEY).join(_ends(members), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("below") - F.col("over") - F.col("so_far")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end in each opening, however many: first joined into pieces, then digested in order."""
    spark = members.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "depth long, prefix long, turn long, first long, ids string"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, key, size = [], None, 0
            for *here, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if here != key or size > _PIECE:
                    made.append((*here, conv, []))
                    key, size = here, 0
                made[-1][-1].append(str(conv))
                size += len(made[-1][-1][-1]) + 1
            columns = list(zip(*made)) or [[]] * 5
            types = [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)),
                                              pa.array([",".join(ids) for ids in columns[-1]], pa.string())],
                                             names=[*_KEY, "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        key, state = None, None
        for batch in batches:
            made = []
            for *here, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if here == key:
                    state.update(b"," + ids.encode())
                else:
                    if key:
                        made.append((*key, state.hexdigest()))
                    key, state = here, sha256(ids.encode())
            yield rows(made)
        if key:
            yield rows([(*key, state.hexdigest())])

    def rows(made: list[tuple]) -> pa.RecordBatch:
        types = [*[pa.int64()] * 3, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*made)) or [[]] * 4, types)],
                                          names=[*_KEY, "ends_sha256"])

    order = [*_KEY, "conv_id"]
    joined = members.where("last").select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .mapInArrow(pieces, schema)
    return joined.repartition(parts, *_KEY).sortWithinPartitions(*_KEY, "first") \
        .mapInArrow(digests, "depth long, prefix long, turn long, ends_sha256 string")

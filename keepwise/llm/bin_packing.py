"""Token-id matrices: documents packed best-fit-decreasing into rows of fixed length."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from keepwise.llm.columns import slices
from keepwise.llm.pieces import PIECES

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS = re.compile(r"[^\S\x1c-\x1f]*")  # as the pattern sees them: Python's \s also takes four control characters
MAX_ENCODED = 100_000
"""Characters that the tokenizer gets at once, unless more of them belong together."""
BLOCK_TOKENS = 2_000_000
"""Tokens packed together, which bounds a task's memory."""
SCHEMA = ("sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
          "doc_ids array<long>, starts array<long>")


@functools.cache
def load_ranks(path: str, pattern: str = SPLIT_PATTERN):
    """The ``tiktoken`` encoding of a rank file, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path + pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(path: str, text: str) -> np.ndarray:
    """Ids of ``text``, which reaches the tokenizer in parts that it would tell apart anyway.

    Its pattern can't get through very long runs of blanks, so these are
    encoded as the one piece that the pattern makes of them.
    """
    encoding = load_ranks(path)
    if len(text) <= MAX_ENCODED:
        return encoding.encode_to_numpy(text, disallowed_special=())
    made, at, end = [], 0, 0
    for piece in PIECES.finditer(text):
        if piece.end() - at > MAX_ENCODED and end > at:
            made.append(encoding.encode_to_numpy(text[at:end], disallowed_special=()))
            at = end
        end = piece.end()
        if end - at > MAX_ENCODED:
            blanks = _BLANKS.match(text, at, end).end() - at
            if at + blanks < end:  # a blank just before other characters is a piece of its own or starts theirs
                blanks = max(0, blanks - 1)
            if blanks:
                made.append(load_ranks(path, r"[\s\S]+").encode_to_numpy(text[at:at + blanks], disallowed_special=()))
            made.append(encoding.encode_to_numpy(text[at + blanks:end], disallowed_special=()))
            at = end
    made.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(made)


class RoomTree:
    """Bins by the room they have left, as a segment tree over 0..capacity that counts bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of a bin with the least room that is at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` by bin: the longest first, each into the fullest bin that still takes it."""
    rooms, bins = RoomTree(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, number = rooms.take(sizes[i]) or (capacity, len(bins))
        if number == len(bins):
            bins.append([])
        bins[number].append(i)
        if room > sizes[i]:
            rooms.add(room - sizes[i], number)
    return bins


def pack_matrix(docs: DataFrame, ranks_file: str, end_id: int = 50256, capacity: int = 2048,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of a token-id matrix that hold all documents, each followed by ``end_id``.

    Documents longer than ``capacity`` are cut into full rows and a rest, and
    no id is lost.  Returns, per row: ``input_ids``, ``capacity`` little-endian
    unsigned numbers of 16 bits (32 where the vocabulary needs it), padded with
    ``end_id``; ``position_ids`` (32 bits), which start again from 0 with every
    segment and in the padding; ``cu_seqlens``, where segments start and the
    last one ends; and each segment's ``doc_ids`` and ``starts`` (ids of its
    document before it).  A null text is empty and gives one ``end_id``; a null
    id stays null.  Partitions pack their own documents in blocks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(ranks_file)
        wide = "<u2" if max(encoding.max_token_value, end_id) < 1 << 16 else "<u4"
        row = TaskContext.get().partitionId() << 40
        names, encoded, size = [], [], 0
        for batch in (part for whole in batches for part in slices(whole, [1], 16 << 20)):
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(ranks_file, value or ""), end_id).astype(wide)
                names.append(name)
                encoded.append(ids)
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    for made in _matrix_rows(names, encoded, capacity, end_id, row):
                        row += made.num_rows
                        yield made
                    names, encoded, size = [], [], 0
        yield from _matrix_rows(names, encoded, capacity, end_id, row)

    return docs.select(docs[doc_id].cast("long"), docs[text]).mapInArrow(pack, SCHEMA)


def _matrix_rows(names: list, encoded: list[np.ndarray], capacity: int, end_id: int,
                 row: int) -> Iterator[pa.RecordBatch]:
    pieces = [(d, s) for d, ids in enumerate(encoded) for s in range(0, len(ids), capacity)]
    sizes = [min(capacity, len(encoded[d]) - s) for d, s in pieces]
    columns: list[list] = [[] for _ in range(6)]
    for i, bin_ in enumerate(best_fit_decreasing(sizes, capacity)):
        ends = np.cumsum([0, *(sizes[p] for p in bin_)])
        ids = np.full(capacity, end_id, encoded[0].dtype)
        ids[:ends[-1]] = np.concatenate([encoded[d][s:s + capacity] for d, s in (pieces[p] for p in bin_)])
        starts = np.repeat([*ends[:-1], ends[-1]], [*np.diff(ends), capacity - ends[-1]])
        for column, value in zip(columns, (row + i, ids.tobytes(), (np.arange(capacity) - starts).astype("<u4").tobytes(),
                                           ends, [names[pieces[p][0]] for p in bin_], [pieces[p][1] for p in bin_])):
            column.append(value)
    types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    if columns[0]:
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)],
                                         names=[x.split()[0] for x in SCHEMA.split(", ")])

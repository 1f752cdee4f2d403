"""Cutting a stream of documents into fixed-length training sequences, in order, with little padding."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keepwise.llm.columns import slices
from keepwise.llm.pieces import piece_ids

BLOCK_TOKENS = 2_000_000
"""Tokens planned at once; each block ends with at most one sequence that isn't full."""
SLICE_BYTES = 4 << 20
"""Text turned into Python strings at once."""
SENTENCE_COST, WORD_COST = 1, 4
"""Cost of cutting a document between sentences and inside one, in tokens of padding."""
LONG_SENTENCE, STEP = 64, 32
"""Sentences of more tokens than the first may also be cut every so many tokens."""
_SENTENCE_END = re.compile(r"""Ġ?["')\]]*[.!?]+["')\]]*(</w>)?""")


def plan_cuts(points: np.ndarray, costs: np.ndarray, capacity: int) -> list[int]:
    """Where to cut so that padding and cutting cost least.

    ``points`` are the positions where a cut may be made, from 0 to the end,
    at most ``capacity`` apart; ``costs`` is what a cut there costs.  Every
    window that ends at a point costs its padding and that cut.  With padding
    written as capacity less length, the best start of a window is the one of
    least cost so far within reach, which a queue of rising costs keeps at its
    head, so each point enters and leaves it once.
    """
    at, price = points.tolist(), costs.tolist()
    total, parent = [0] * len(at), [0] * len(at)
    queue, head = [0], 0
    for j in range(1, len(at)):
        while at[queue[head]] < at[j] - capacity:
            head += 1
        best = queue[head]
        cost = total[j] = total[best] + capacity + price[j]
        parent[j] = best
        while len(queue) > head and total[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = parent[j]
    return [0, *reversed(cuts)]


def cut_points(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream ``ids`` may be cut, and what each costs; ``ends``: where its documents end."""
    sentences = np.union1d(np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1, ends)
    starts = np.concatenate(([0], sentences[:-1]))
    long = np.flatnonzero(sentences - starts > LONG_SENTENCE)
    inside = [np.arange(starts[i] + STEP, sentences[i], STEP) for i in long]
    points = np.concatenate([[0], sentences, *inside]).astype(np.int64)
    costs = np.concatenate([[0], np.where(np.isin(sentences, ends), 0, SENTENCE_COST),
                            np.full(sum(map(len, inside)), WORD_COST)]).astype(np.int64)
    order = np.argsort(points, kind="stable")
    return points[order], costs[order]


def pack_in_order(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                  text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut ``docs`` into pieces that fill sequences of ``capacity`` tokens, in the order they are read.

    A document is its token ids, without special tokens, then ``end_id``; a
    null text has only that.  Returns a row per piece: the columns ``keep``,
    ``start`` (ids of the document before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.  Every id lies in one piece.  Each partition
    packs its own documents block by block, so nothing is shuffled and a lost
    task can be run again by itself.
    """
    schema = StructType([docs.schema[c] for c in keep]).add("start", "long").add("length", "long") \
        .add("token_ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(tokenizer_file)
        vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
        ends_sentence = np.zeros(max(vocabulary.values()) + 2, bool)
        ends_sentence[[i for token, i in vocabulary.items() if _SENTENCE_END.fullmatch(token)]] = True
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        rows, encoded, size = [], [], 0
        for part in (p for batch in batches for p in slices(batch, [len(keep)], SLICE_BYTES)):
            first = 0
            for i, value in enumerate(part.column(len(keep)).to_pylist(), 1):
                encoded.append(b"".join([*encoder.encode(value), end]))
                size += len(encoded[-1]) // 4
                if size >= BLOCK_TOKENS or i == part.num_rows:
                    # Copied, as a slice would hold on to the texts beside it.
                    rows.append(part.select(list(range(len(keep)))).take(pa.array(range(first, i))))
                    first = i
                if size >= BLOCK_TOKENS:
                    made, sequence = _pack_block(rows, encoded, ends_sentence, capacity, sequence, schema.names)
                    yield made
                    rows, encoded, size = [], [], 0
        if encoded:
            yield _pack_block(rows, encoded, ends_sentence, capacity, sequence, schema.names)[0]

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(pack, schema)


def _pack_block(rows: list[pa.RecordBatch], encoded: list[bytes], ends_sentence: np.ndarray, capacity: int,
                sequence: int, names: list[str]) -> tuple[pa.RecordBatch, int]:
    """The pieces of a block's documents, and the next free sequence number."""
    data = b"".join(encoded)
    ends = np.cumsum([len(x) // 4 for x in encoded])
    starts = np.concatenate(([0], ends[:-1]))
    cuts = np.array(plan_cuts(*cut_points(np.frombuffer(data, "<u4"), ends, ends_sentence), capacity))
    bounds = np.union1d(cuts, ends)
    at = bounds[:-1]
    doc = np.searchsorted(starts, at, "right") - 1
    window = np.searchsorted(cuts, at, "right") - 1
    ids = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((bounds * 4).astype(np.int32)),
                                                       pa.py_buffer(data)])
    kept = pa.Table.from_batches(rows).combine_chunks().take(pa.array(doc))
    columns = [*(c.combine_chunks() for c in kept.columns), at - starts[doc], np.diff(bounds), ids,
               (ends - starts)[doc], sequence + window, at - cuts[window]]
    columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns]
    return pa.RecordBatch.from_arrays(columns, names=names), sequence + len(cuts) - 1

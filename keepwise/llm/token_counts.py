"""Token counts of whole texts, without keeping any ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keepwise.llm.columns import add_columns
from keepwise.llm.pieces import piece_lengths


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the ``tokenizers`` library for ``tokenizer_file``
    without added special tokens; a special token's string inside a text is
    read as the library does by default.  Arrow batches are cut by bytes, long
    texts at blanks that no token spans, and only lengths leave the worker.
    A null text counts as empty.  Rows are neither dropped nor merged; columns
    of the same names are replaced.
    """

    def measure(texts: list) -> list[list]:
        encoder = piece_lengths(tokenizer_file)
        counts = [sum(encoder.encode(t)) for t in texts]
        return [[len(t.encode()) if t else 0 for t in texts], counts, [n > limit for n in counts]]

    return add_columns(docs, [text], "n_bytes long, n_tokens long, over_limit boolean", measure, keep)

"""Exact tokenizer output for whole texts, encoded piece by piece.

A byte-level or word-level BPE tokenizer never joins text across certain
blanks, so a text may be cut there, each piece encoded alone, and the ids
joined again without changing one of them.  Most pieces of a corpus repeat,
so a worker keeps the ids of those it has met and the tokenizer only ever
sees new ones.  Very long texts are cut the same way and never reach the
tokenizer whole, unless they hold no blank.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

# A character that a tokenizer does not treat as blank: Python's \s also takes four control characters.
_INK = r"[\S\x1c-\x1f]"
_BLANK = r"[^\S\x1c-\x1f]"
PIECES = re.compile(rf" ?{_INK}+|\n(?={_INK})|{_BLANK}+(?= {_INK})|{_BLANK}+{_INK}*")

MAX_KEPT = 500_000
"""Pieces, about, whose ids a worker keeps, which are the first it meets and so nearly all frequent ones.  The others
are encoded each time; the limit bounds memory and changes no result."""

_encoders: dict[tuple[str, str], PieceEncoder] = {}


class PieceEncoder:
    """Encodes pieces with a ``tokenizers`` file and remembers ``convert(ids)`` of each."""

    def __init__(self, path: str, convert: Callable[[list[int]], object]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.convert = convert
        self.known: dict[str | bytes, object] = {}
        # Where blanks leave no trace, texts are cut at every ASCII blank, which is faster and repeats pieces more.
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in (" \n", "a b", " a", "b")]
        self.drops_blanks = not ids[0] and ids[1] == ids[2] + ids[3]

    def encode(self, text: str | None) -> Iterable:
        """The converted ids of each piece of ``text``, in order."""
        pieces = (text or "").encode().split() if self.drops_blanks else PIECES.findall(text or "")
        known = self.known
        try:
            return list(map(known.__getitem__, pieces))
        except KeyError:
            pass
        new = [p for p in dict.fromkeys(pieces) if p not in known]
        texts = [p.decode() for p in new] if self.drops_blanks else new
        made = {piece: self.convert(found.ids)
                for piece, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))}
        if len(known) < MAX_KEPT:
            known.update(made)
            return list(map(known.__getitem__, pieces))
        return [made[p] if p in made else known[p] for p in pieces]


def piece_lengths(path: str) -> PieceEncoder:
    """The worker's encoder that keeps only how many tokens a piece has."""
    if (path, "length") not in _encoders:
        _encoders[path, "length"] = PieceEncoder(path, len)
    return _encoders[path, "length"]


def piece_ids(path: str) -> PieceEncoder:
    """The worker's encoder that keeps ids as unsigned 32-bit numbers in the machine's (little-endian) order."""
    if (path, "ids") not in _encoders:
        _encoders[path, "ids"] = PieceEncoder(path, lambda ids: array("I", ids).tobytes())
    return _encoders[path, "ids"]

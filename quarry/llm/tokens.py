"""Token ids of whole texts, from a tokenizer file, as packed 32-bit numbers."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from string import punctuation

import numpy as np

#: Characters that count as white space in the tokenizer's split pattern.
SPACE = "\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: Letters of the Latin and Cyrillic scripts.
LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0410-\u044F"
#: Parts that the split pattern never joins: a run of letters or digits before a mark or white space, else all up to
#: the next white space, each with the space before it; or white space.
PART = re.compile(
    f" ?(?:[{LETTERS}]++|[0-9]++)(?![^{SPACE}{re.escape(punctuation)}])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
END = array("I", [0]).tobytes()
#: Characters of the parts remembered, and texts split at a time; both bound the memory of a worker.
REMEMBERED, TEXTS_AT_ONCE = 40_000_000, 64
#: What a part costs beside its characters, in the same unit.
ENTRY = 24
WORDS_AT_ONCE = 200


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    The ids of a text are those of its parts in a row, so each distinct part is
    encoded once and remembered. When half of the memory is full, it becomes the older
    half and the one before is forgotten; parts still in use move to the newer half.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0
        (self.line_end,) = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text and the end mark, id 0, as unsigned little-endian 32-bit numbers."""
        for some in batched(texts, TEXTS_AT_ONCE):
            parts = [PART.findall(t or "") for t in some]
            ids = [[*map(self.known.get, p)] for p in parts]
            gaps = [[i for i, known in enumerate(found) if known is None] for found in ids]
            self._learn({p[i] for p, gap in zip(parts, gaps) for i in gap})
            for p, found, gap in zip(parts, ids, gaps):
                for i in gap:
                    found[i] = self.known[p[i]]
                yield b"".join(found) + END

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of ``new`` parts."""
        if self.held > REMEMBERED // 2:
            self.known, self.older, self.held = {}, self.known, 0
        self.known.update((p, self.older[p]) for p in new if p in self.older)
        self.known.update(self._encoded(sorted(p for p in new if p not in self.older)))
        self.held += sum(map(len, new)) + ENTRY * len(new)

    def _encoded(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids. Words are encoded many at a time with line ends between, which join with no word."""
        words, spaces = [p for p in parts if not p.isspace()], [p for p in parts if p.isspace()]
        for part, found in zip(spaces, self.tokenizer.encode_batch_fast(spaces, add_special_tokens=False)):
            yield part, array("I", found.ids).tobytes()
        lots = list(batched(words, WORDS_AT_ONCE))
        for lot, found in zip(lots, self.tokenizer.encode_batch_fast(["\n".join(lot) for lot in lots], add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends, ids = [*np.flatnonzero(ids == self.line_end).tolist(), len(ids)], ids.tobytes()
            yield from ((word, ids[4 * at : 4 * end]) for word, at, end in zip(lot, (0, *(e + 1 for e in ends)), ends))


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share what it remembers."""
    return TextEncoder(path)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vocabulary_size(path: str) -> int:
    """Number of ids that the tokenizer file can give."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()

"""Array views of text columns: words, lines and fingerprints of many texts at once.

The corpus operators read text as Arrow batches and work on its UTF-8 bytes
with numpy.  ``blocks`` packs the rows of a batch into blocks of bounded
size, one line break between texts, so that every step is a few array
operations per block instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text in a block, apart from a single longer text, which is a block of its own.
BLOCK_BYTES = 1 << 18

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the SplitMix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold:
        values[65:91] = values[97:123]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, 2**bits of each."""
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(1 << bits, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


class Block:
    """Texts joined by line breaks, with a line break before the first and after the last.

    ``start`` and ``end`` hold the byte range of each text in ``data``; a null
    text counts as an empty one.
    """

    def __init__(self, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.end = np.cumsum(size + 1)
        self.start = self.end - size

    def __len__(self) -> int:
        return len(self.start)

    def sums(self, fold: bool = False) -> np.ndarray:
        """Prefix sums from which ``fingerprint`` takes the value of any byte range.

        With ``fold``, the letters A-Z count as a-z.
        """
        n = len(self.data)
        power, _ = _powers(max(19, int(n).bit_length()))
        out = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _EXACT)[self.data] * power[:n], out=out[1:])
        return out

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of each text's first word (one more at the end)."""
        gap = SPACE[self.data]
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        start, end = edge[::2], edge[1::2]
        return start, end, np.append(np.searchsorted(start, self.start), len(start))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line, and the index of each text's first line (one more at the end)."""
        end = np.flatnonzero(self.data == 10)
        start, end = end[:-1] + 1, end[1:]
        return start, end, np.append(np.searchsorted(start, self.start), len(start))


#: Characters used in place of letters, and the letters they stand for.
_DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_PLAIN = np.arange(256, dtype=np.uint8)
for _a, _b in _DISGUISE.items():
    _PLAIN[ord(_a)] = ord(_b)
#: Letters, and the bytes of characters beyond ASCII.
LETTER = np.array([chr(i).isalpha() or i >= 128 for i in range(256)])
DIGIT = np.array([chr(i) in "0123456789" for i in range(256)])


def plain_words(block: Block, restore: bool = True) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """The block without punctuation, and its words.

    With ``restore``, digits and signs that stand for letters become these,
    and other digits go; otherwise digits stay as they are.
    """
    data = _PLAIN[block.data] if restore else block.data
    keep = LETTER[data] | SPACE[data]
    if not restore:
        keep |= DIGIT[data]
    moved = np.append(0, np.cumsum(keep))
    out = Block([])
    out.data, out.start, out.end = data[keep], moved[block.start], moved[block.end]
    return out, *out.words()


def fingerprint(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit values of the byte ranges: equal for equal content, wherever it stands."""
    _, inverse = _powers(max(19, int(len(sums) - 1).bit_length()))
    return mix((sums[end] - sums[start]) * inverse[start])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Value of every run of ``size`` words, from the values of the words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _ODD + words[k:k + n]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """Index of the text that each item belongs to, from the first-item indexes."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _text_column(batch: pa.RecordBatch, text: str) -> tuple[pa.Array, np.ndarray]:
    """The texts as bytes, and their sizes."""
    column = batch.column(batch.schema.get_field_index(text))
    column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    return column, pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy().astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text each."""
    for batch in batches:
        column, sizes = _text_column(batch, text)
        first = 0
        while first < len(sizes):
            n = max(1, int(np.searchsorted(np.cumsum(sizes[first:first + limit]), limit, "right")))
            yield batch.slice(first, n), Block(column.slice(first, n).to_pylist())
            first += n


def pieces(batches: Iterator[pa.RecordBatch], overlap: int, text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block, np.ndarray]]:
    """Like ``blocks``, but a text above ``limit`` comes in pieces, so memory does not follow the longest text.

    Each piece starts ``limit`` bytes after the last and reads ``overlap``
    bytes into the next.  The third value is where each piece starts in its text.
    """
    for batch in batches:
        long = np.flatnonzero(_text_column(batch, text)[1] > limit)
        first = 0
        for i in [*long.tolist(), batch.num_rows]:
            for part, block in blocks(iter([batch.slice(first, i - first)]), text, limit):
                yield part, block, np.zeros(len(block), np.int64)
            if i < batch.num_rows:
                whole = batch.slice(i, 1)
                data = _text_column(whole, text)[0][0].as_py()
                for start in range(0, len(data), limit):
                    yield whole, Block([data[start:start + limit + overlap]]), np.array([start])
            first = i + 1


class KeyTable:
    """Positions of 64-bit keys in a fixed list, for many queries at once.

    Keys are addressed by their leading bits; the few that meet in one slot
    are found by binary search instead.
    """

    def __init__(self, keys: np.ndarray):
        self.bits = max(8, int(len(keys)).bit_length() + 2)
        slot = self._slot(keys)
        order = np.argsort(keys, kind="stable")
        self.sorted, self.order = keys[order], order
        count = np.bincount(slot, minlength=1 << self.bits)
        self.crowded = count > 1
        self.place = np.full(1 << self.bits, -1, np.int32)
        self.place[slot] = np.arange(len(keys), dtype=np.int32)
        self.keys = np.append(keys, np.uint64(0))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key in the list, -1 where it is not there."""
        slot = self._slot(keys)
        place = self.place[slot]
        place[self.keys[place] != keys] = -1
        rest = np.flatnonzero(self.crowded[slot] & (place < 0))
        if len(rest):
            near = np.minimum(np.searchsorted(self.sorted, keys[rest]), len(self.sorted) - 1)
            hit = self.sorted[near] == keys[rest]
            place[rest[hit]] = self.order[near[hit]]
        return place

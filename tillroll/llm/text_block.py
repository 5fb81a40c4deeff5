"""Words, lines, windows and hashes of a block of texts as numpy arrays.

The operators of this subpackage read texts in Arrow batches and work on whole blocks of
documents at once. A block holds the UTF-8 bytes of consecutive texts and their bounds; words
are byte ranges, and any range can be hashed in constant time from one running sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


#: Ranges are hashed modulo a prime, twice with different bases. Modulo a power of two, some regular
#: strings (Thue-Morse words) would have equal hashes whatever the base.
_PRIME = (1 << 31) - 1
_BASES = (0x3C6EF372, 0x1F83D9AB)
_STRETCH = 1 << 14


def _remainders(values: np.ndarray) -> np.ndarray:
    found = (values & np.uint64(_PRIME)) + (values >> np.uint64(31))
    found = (found & np.uint64(_PRIME)) + (found >> np.uint64(31))
    found -= np.uint64(_PRIME) * (found >= _PRIME)
    return found


def _series(base: int, size: int) -> np.ndarray:
    """The first powers of ``base`` modulo the prime."""
    found = np.ones(size, np.uint64)
    done = 1
    while done < size:
        more = min(done, size - done)
        found[done : done + more] = _remainders(found[:more] * np.uint64(pow(base, done, _PRIME)))
        done += more
    return found.astype(np.uint32)


@lru_cache(maxsize=1)
def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(_series(base, size), _series(pow(base, -1, _PRIME), size)) for base in _BASES]


def powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each base, its powers and those of its inverse, at least ``size`` of them."""
    return _powers(BLOCK_BYTES * 9 // 8 if size <= BLOCK_BYTES * 9 // 8 else 1 << int(size).bit_length())


class RangeHashes:
    """62-bit hashes of any range of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        ups = [up for up, _ in powers(len(codes) + 1)]
        self.sums = [np.zeros(len(codes) + 1, np.uint64) for _ in _BASES]
        for at in range(0, len(codes), _STRETCH):  # short enough for the processor's cache
            part = codes[at : at + _STRETCH]
            for half, up, sums in zip((part & np.uint64(_PRIME), part >> np.uint64(33)), ups, self.sums, strict=True):
                half *= up[at : at + len(part)]
                high = half >> np.uint64(31)
                half &= np.uint64(_PRIME)
                half += high
                half[0] += sums[at]
                np.cumsum(half, out=sums[at + 1 : at + 1 + len(part)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        high, low = (_remainders(_remainders(sums[ends] - sums[starts]) * down[starts])
                     for sums, (_, down) in zip(self.sums, powers(len(self.sums[0])), strict=True))
        return mix((high << np.uint64(31) | low) + (ends - starts).astype(np.uint64))


def word_bytes(separators: bytes = WHITESPACE) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


_WORD_BYTES = word_bytes()


class TextBlock:
    """The UTF-8 bytes of consecutive texts; a null text counts as empty."""

    def __init__(self, texts: pa.Array):
        if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type):
            texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        else:
            texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, table: np.ndarray = _WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and where each text's words begin (one more entry than texts)."""
        inside = table[self.data]
        change = np.zeros(len(inside) + 1, bool)
        change[1:-1] = inside[1:] != inside[:-1]
        if len(inside):
            change[0], change[-1] = inside[0], inside[-1]
        # a text that begins right after another one's last word splits what would look like one word
        seams = np.unique(self.bounds[1:-1])
        seams = seams[(seams > 0) & (seams < len(inside))]
        seams = seams[inside[seams] & inside[seams - 1]]
        edges = np.flatnonzero(change)
        if len(seams):
            edges = np.sort(np.concatenate([edges, seams, seams]))
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def hashes(self) -> RangeHashes:
        return RangeHashes(_BYTE_CODES[self.data])


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


class WordCodes:
    """Token ids of the distinct words that a process has met, for tokens that never span white space.

    ``encode`` takes words and returns all their ids in a row and the number of ids of each. A worker
    process keeps what it has encoded from one block, and one task, to the next; at ``limit`` words it
    forgets them all and starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 3_000_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.known, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.offsets, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.known):
            return np.zeros(len(hashes), np.int32), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self.row[place], self.known[place] == hashes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self.encode(words)
        self.row = np.concatenate([self.row, np.arange(len(self.sizes), len(self.sizes) + len(words), dtype=np.int32)])
        self.offsets = np.concatenate([self.offsets, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes.astype(np.int32)])
        self.known = np.concatenate([self.known, hashes])
        order = np.argsort(self.known, kind="stable")
        self.known, self.row = self.known[order], self.row[order]

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of consecutive texts: all ids, and where each text's ids begin (one more entry than texts)."""
        parts = []
        if len(self.known) > self.limit:
            self._forget()
        new: dict[int, str] = {}
        for batch in blocks(iter([pa.record_batch({"text": texts})]), "text"):
            block = TextBlock(batch.column("text"))
            starts, ends, first = block.words()
            own, sample, word = np.unique(block.hashes().of(starts, ends), return_index=True, return_inverse=True)
            missing = ~self._rows(own)[1]
            at, data = sample[missing], block.data.tobytes()
            for key, a, b in zip(own[missing].tolist(), starts[at].tolist(), ends[at].tolist(), strict=True):
                if key not in new:
                    new[key] = data[a:b].decode()
            parts.append((own, word.astype(np.int32), first))
        if new:
            self._learn(np.fromiter(new, np.uint64, len(new)), list(new.values()))
        for own, word, first in parts:
            row = self._rows(own)[0][word]
            per_word = self.sizes[row]
            upto = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])
            source = np.repeat(self.offsets[row] - upto[:-1], per_word) + np.arange(upto[-1])
            yield self.ids[source], upto[first]

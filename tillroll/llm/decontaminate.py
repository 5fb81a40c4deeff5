"""Benchmark decontamination: find test passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words of ASCII letters, digits and all other non-ASCII
characters. The automaton holds every window of ``window`` consecutive words of every test item (an
item of fewer words is one window), and each document is scanned once. Its symbols are numbers of words, not
letters, so it takes about 60 bytes of memory for each byte of the benchmark. Hits are ranges of words, and are mapped
from there to places in the original text.

The benchmark is written to the shared checkpoint folder, in parts of about ``max_benchmark_bytes`` by
a hash of the item. Each task scans its documents with the automaton of one part after the other and
puts the results together, so that no process holds more than one part at a time. With several parts a
task takes more documents at a time, as the parts are loaded anew for each lot.

Null and empty texts have no words; items without words match nothing. Rows with the same item id
count as one item. Items without an id count for the words that are hit, but not among the items found.
Documents are judged row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import open_folder
from tillroll.llm.text_block import blocks
from tillroll.session import new_shared_folder

#: Bytes of text that are scanned at a time with a single part, and with several.
SCAN_BYTES, SCAN_BYTES_PARTS = 8 << 20, 64 << 20
PART_BYTES = 16 << 20

#: Bytes as words see them: A-Z in lower case, and a space for all other ASCII but letters and digits.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


FOUND = pa.schema([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()),
    ("contaminated", pa.bool_()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _words(text: bytes | None) -> list[bytes]:
    return [w for w in (text or b"").translate(_NORMAL).split(b" ") if w]


class Passages:
    """The automaton over all windows of the test items."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}  # from 1; 0 stands for words that no item has
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.lengths: list[int] = []
        self.items: list[frozenset[str]] = []
        for item, text in items:
            symbols = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text)]
            own = frozenset() if item is None else frozenset([item])
            for i in range(max(1, len(symbols) - window + 1) if symbols else 0):
                key = tuple(symbols[i : i + window])
                known = self.automaton.get(key, None)
                if known is None:
                    self.automaton.add_word(key, len(self.lengths))
                    self.lengths.append(len(key))
                    self.items.append(own)
                elif not own <= self.items[known]:
                    self.items[known] |= own
        if self.lengths:
            self.automaton.make_automaton()

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words; word ranges that are hit, merged; the items they come from."""
        words = _words(text)
        if not self.lengths or not words:
            return len(words), [], set()
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        for end, found in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            first = end + 1 - self.lengths[found]
            while ranges and first <= ranges[-1][1]:
                first = min(first, ranges.pop()[0])
            ranges.append((first, end + 1))
            items |= self.items[found]
        return len(words), ranges, items


def original_ranges(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges of the original text for ranges of word numbers."""
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    edge = np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return [(int(starts[a]), int(ends[b - 1])) for a, b in ranges]


@lru_cache(maxsize=1)
def _passages(part: str, window: int) -> Passages:
    store, path = open_folder(part)
    items = pq.read_table(path, filesystem=store)
    return Passages(zip(items["item_id"].to_pylist(), items["text"].to_pylist(), strict=True), window)


def save_parts(benchmark: DataFrame, max_benchmark_bytes: int) -> list[str]:
    """Write the test items in parts of about ``max_benchmark_bytes``, and return the folder of each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.encode("text", "UTF-8").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder, parts = new_shared_folder(benchmark.sparkSession, "benchmark"), size // max_benchmark_bytes + 1
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        chosen.write.parquet(f"{folder}/{part}")
    return [f"{folder}/{part}" for part in range(parts)]


def _merged(parts: list[tuple[int, list[tuple[int, int]], set[str]]]) -> tuple[int, list[tuple[int, int]], set[str]]:
    if len(parts) == 1:
        return parts[0]
    ranges: list[tuple[int, int]] = []
    for first, last in sorted(r for _, found, _ in parts for r in found):
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(last, ranges[-1][1]))
        else:
            ranges.append((first, last))
    return parts[0][0], ranges, set().union(*(items for _, _, items in parts))


def _scan(texts: list[bytes | None], parts: list[str], window: int) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """Find the passages of all parts, with one automaton in memory at a time."""
    found: list[list] = [[] for _ in texts]
    for part in parts:
        if len(parts) > 1:
            passages = None
            _passages.cache_clear()  # the last part goes before the next one is loaded
        passages = _passages(part, window)
        for text, own in zip(texts, found, strict=True):
            own.append(passages.find(text))
    return [_merged(own) for own in found]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_benchmark_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: its words, how many lie in test passages, which items, and where in the text.

    ``hits`` lists the byte ranges of the original text that belong to test passages.
    """
    parts = save_parts(benchmark, max_benchmark_bytes)
    size = SCAN_BYTES if len(parts) == 1 else SCAN_BYTES_PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", size):
            rows = []
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for text, (n, ranges, items) in zip(texts, _scan(texts, parts, window), strict=True):
                listed = ",".join(sorted(items)).encode()
                rows.append({
                    "n_words": n, "n_hit": sum(b - a for a, b in ranges), "n_items": len(items),
                    "items_sha256": hashlib.sha256(listed).hexdigest(), "contaminated": bool(ranges),
                    "hits": [{"start": a, "end": b} for a, b in original_ranges(text, ranges)] if ranges else [],
                })
            found = pa.RecordBatch.from_pylist(rows, FOUND)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], ["doc_id", *FOUND.names])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
                             "hits array<struct<start: long, end: long>>"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_benchmark_bytes: int = PART_BYTES) -> DataFrame:
    """The documents that hold no test passage, with all their columns."""
    parts = save_parts(benchmark, max_benchmark_bytes)
    size = SCAN_BYTES if len(parts) == 1 else SCAN_BYTES_PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", size):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            yield batch.filter(pa.array([not ranges for _, ranges, _ in _scan(texts, parts, window)]))

    return docs.mapInArrow(run, docs.schema)

"""SimHash near-duplicates: all fingerprints within a few bits of each other, by exact tiled comparison.

A fingerprint has 64 bits; each is set if over half of the text's word shingles have it set in their
hash. Equal fingerprints are taken together first, so copies cost nothing more.

To compare fingerprints without trying all pairs, the 64 bits are cut into ``radius + 2`` pieces.
Two fingerprints that differ in at most ``radius`` bits agree in two pieces at least, so each is filed under
every pair of its pieces, and only those under the same pair are compared. There, sorted by their
number of set bits, they are compared tile by tile with exclusive-or and bit counts; a pair of tiles
whose bit counts lie further apart than the radius is skipped. No link is lost.

Null, empty and blank texts have fingerprint zero and link like any other. Rows with equal ids count
as one document; a null id joins no other document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.text_block import blocks
from tillroll.session import saved

TILE = 128
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints(texts: list[bytes | None], words: int = 4, seed: int = 42) -> np.ndarray:
    """The 64-bit fingerprint of each text."""
    hashes: list[int] = []
    counts = []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        parts = (text or b"").translate(_LOWER).split()
        joined, before = b" ".join(parts), len(hashes)
        if len(parts) > words:
            ends = np.cumsum([len(p) + 1 for p in parts])
            starts = [0, *ends[: len(parts) - words].tolist()]
            hashes += [digest(joined[a:b], seed) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist(), strict=True)]
        elif parts:
            hashes.append(digest(joined, seed))
        counts.append(len(hashes) - before)
    result = np.zeros(len(texts), np.uint64)
    sizes = np.array(counts)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[some], axis=0, dtype=np.int64)
        major = 2 * set_bits > sizes[some, None]
        result[some] = np.packbits(major, axis=1, bitorder="little").view("<u8")[:, 0]
    return result


def add_fingerprints(docs: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = fingerprints(batch.column("text").cast(pa.large_binary()).to_pylist(), words, seed)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _roots(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    found = parent[rows]
    while True:
        above = parent[found]
        if np.array_equal(above, found):
            return found
        found = above


def link_within(key: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by key and bit count, the first row of each row's linked group under its key."""
    population = np.bitwise_count(prints).astype(np.int16)
    parent = np.arange(len(prints))
    for a in range(0, len(prints), TILE):
        rows_a = slice(a, min(a + TILE, len(prints)))
        last = rows_a.stop - 1
        for b in range(a, len(prints), TILE):
            if key[b] > key[last] or (key[b] == key[last] and population[b] > population[last] + radius):
                break  # all that follows is under other keys or has too many bits
            rows_b = slice(b, min(b + TILE, len(prints)))
            near = np.bitwise_count(prints[rows_a, None] ^ prints[None, rows_b]) <= radius
            near &= key[rows_a, None] == key[None, rows_b]
            i, j = np.nonzero(near)
            i, j = _roots(parent, i + a), _roots(parent, j + b)
            apart = i != j
            for x, y in {*zip(i[apart].tolist(), j[apart].tolist(), strict=True)}:
                while parent[x] != x:
                    x = parent[x]
                while parent[y] != y:
                    y = parent[y]
                parent[max(x, y)] = min(x, y)
    return _roots(parent, np.arange(len(prints)))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits; ``prints`` has distinct ones, each with a node number."""
    pieces = radius + 2
    edges = [round(i * 64 / pieces) for i in range(pieces + 1)]

    def piece(i: int):
        width = edges[i + 1] - edges[i]
        return F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit((1 << width) - 1))

    keys = [
        piece(i) + F.shiftleft(piece(j), 24) + F.lit(n << 48) for n, (i, j) in enumerate(combinations(range(pieces), 2))
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, FILED)
        if not table.num_rows:
            return
        key, found, node = (table.column(c).to_numpy() for c in FILED.names)
        found = found.view(np.uint64)
        order = np.lexsort((np.bitwise_count(found), key))
        key, found, node = key[order], found[order], node[order]
        root = link_within(key, found, radius)
        linked = root != np.arange(len(root))
        yield pa.record_batch({"a": node[linked], "b": node[root[linked]]})

    # distinct fingerprints only: a partition holds 24 bytes for each
    return (prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
            .repartition("key").mapInArrow(run, "a long, b long"))


FILED = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64()), ("node", pa.int64())])


def near_duplicates(docs: DataFrame, words: int = 4, seed: int = 42, radius: int = 4) -> DataFrame:
    """Per document: fingerprint (16 hex digits) and component_id, the smallest id it is linked to, directly or not."""
    prints = saved(add_fingerprints(docs, words, seed), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes.where("node IS NOT NULL"), radius))
    joined = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(joined, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, seed: int = 42, radius: int = 4) -> DataFrame:
    """One document of each linked group, the one with the smallest id, with all its columns.

    Documents with a null id stay.
    """
    copies = near_duplicates(docs, words, seed, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)

"""Exact substring deduplication with suffix arrays built bucket by bucket.

A byte is removed if it lies in a string of ``length`` bytes that also starts earlier: in a document with a
smaller id, or before in the same one. Strings are judged on the input, not on what is left.

Most text repeats nowhere or as a whole, which is settled without sorting (see ``repeats``). The rest, the text around the
edges of repeats, is sorted by suffix. Its suffixes are dealt out into buckets that share a
string, and tasks sort one bucket at a time:

1. The places whose number modulo 7 is 0, 1 or 3 are a difference cover: for any two places there is a
   shift of less than 7 that brings both onto it. The suffixes that start on the cover are ranked
   first, by doubling the compared length until it exceeds a window.
2. All suffixes are then sorted by their first 7 bytes. Ties are resolved by the ranks of the cover
   places that both reach by their common shift, not by comparing further text.

A task holds one bucket's text and a few numbers for each of its bytes. Neighbours in the sorted
order that agree over a window are the repeats.

Null and empty texts have no bytes. A repeated id counts once, with the smallest of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import repeats
from tillroll.llm.text_block import TextBlock, blocks
from tillroll.session import saved

MARKED = 32
BUCKET_BYTES = 2 << 20
COVER, PERIOD = (0, 1, 3), 7
#: For the remainders of two places, the shift that brings both onto the cover.
SHIFT = [[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER) for b in range(PERIOD)] for a in range(PERIOD)]


def _first_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as a number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def cover_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """The rank of every suffix that starts on the difference cover, among its like, by ``depth`` bytes at least."""
    places = np.flatnonzero(np.isin(np.arange(len(data)) % PERIOD, COVER))
    ranks = np.zeros(len(data) + 2 * depth + 2 * PERIOD, np.int64)
    ranks[places] = _dense(_first_bytes(data)[places] >> np.uint64(8)) + 1
    known = PERIOD
    while known < depth:
        # a multiple of the period further on lies on the cover too
        ranks[places] = _dense(ranks[places] << 32 | ranks[places + known]) + 1
        known *= 2
    return ranks


def sort_suffixes(data: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the suffixes that start there, compared by ``depth`` bytes at least."""
    ranks = cover_ranks(data, depth)
    bucket = _dense(_first_bytes(data)[places] >> np.uint64(8)) << 32
    by_class = [np.flatnonzero(places % PERIOD == r) for r in range(PERIOD)]
    sorted_keys = {
        (r, d): np.sort(bucket[own] | ranks[places[own] + d]) for r, own in enumerate(by_class) for d in {SHIFT[r][s] for s in range(PERIOD)}
    }
    position = np.zeros(len(places), np.int64)
    for r, own in enumerate(by_class):
        for s in range(PERIOD):
            d = SHIFT[r][s]
            # how many suffixes of class s come before each of class r
            position[own] += np.searchsorted(sorted_keys[s, d], bucket[own] | ranks[places[own] + d])
    return places[np.argsort(position, kind="stable")]


def repeated_windows(data: np.ndarray, places: np.ndarray, doc_id: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows at ``places`` equal one that starts earlier by document and place in it."""
    where = np.empty(len(data) + 1, np.int64)
    where[places] = np.arange(len(places))
    ordered = sort_suffixes(data, places, length)
    block = TextBlock(pa.array([data.tobytes()], pa.large_binary())).hashes().of(ordered, ordered + length)
    group = np.cumsum(np.concatenate([[0], block[1:] != block[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    row = where[ordered]
    by_place = np.lexsort((start[row], doc_id[row], group))
    later = np.zeros(len(row), bool)
    later[1:] = group[by_place][1:] == group[by_place][:-1]
    found = np.zeros(len(places), bool)
    found[row[by_place[later]]] = True
    return found


def _items(block: TextBlock) -> repeats.Items:
    local = _first_bytes(block.data) * np.uint64(0x9E3779B97F4A7C15)
    return repeats.Items(block.hashes(), local ^ local << np.uint64(29), block.bounds)


def _places(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.arange(len(block.data)), np.arange(1, len(block.data) + 1), block.bounds


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """All repeated windows of ``docs`` as ranges: doc_id, start of the first window, and their number."""
    pieces = saved(repeats.find_pieces(docs, _items, repeats.WindowRule(length, MARKED, within=True)), "pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in repeats.whole_marks(batches, BUCKET_BYTES):
            block = TextBlock(bucket.column("piece").combine_chunks())
            n = bucket.column("n").to_numpy()
            piece = np.repeat(np.arange(len(n)), n)
            window = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
            doc_id, start = bucket.column("doc_id").to_numpy()[piece], bucket.column("start").to_numpy()[piece] + window
            found = repeated_windows(block.data, block.bounds[piece] + window, doc_id, start, length)
            yield repeats.runs(doc_id[found], start[found])

    sorted_pieces = (repeats.piece_texts(docs, pieces.where("NOT copied"), _places, length)
                     .repartition("mark").sortWithinPartitions("mark").mapInArrow(run, repeats.RANGE))
    return pieces.where("copied").select("doc_id", "start", "n").unionByName(sorted_pieces)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: what is left of its text, as bytes, and how much was removed in how many places."""
    docs = repeats.unique_documents(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            block = TextBlock(batch.column("text"))
            removed = repeats.covered(batch.column("ranges"), block.bounds, length)
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            seams = block.bounds[:-1][np.diff(block.bounds) > 0]
            begins[seams] = removed[seams]
            left = np.concatenate([[0], np.cumsum(~removed)])[block.bounds]
            kept = block.data[~removed].tobytes()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(block.bounds), "n_removed": block.per_text(removed),
                "n_spans": block.per_text(begins), "kept": pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:], strict=True)], pa.binary()),
            })

    return (repeats.with_ranges(docs, repeated_ranges(docs, length))
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != repeats.NULL_ID, F.col("doc_id"))))


def digests(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the digest of what is left."""
    return remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

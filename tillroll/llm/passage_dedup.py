"""Passage deduplication with suffix trees over word prefixes.

A word is removed if it lies in a passage of ``length`` consecutive words that also starts in a document
with a smaller id. Passages are judged on the input, not on what is left.

Most text repeats nowhere or as a whole, which is settled without a tree (see ``repeats``). For the rest, every
task splits the suffixes it holds by their first words, taking as many words as it needs until each group
fits in memory, and builds one small suffix tree for each group: the sorted suffixes, with how
many words neighbours share. Internal nodes at least ``length`` words deep are the repeated
passages; all their suffixes but those of the smallest document are copies.

Null and empty texts have no words. A repeated id counts once, with the smallest of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import repeats
from tillroll.llm.text_block import RangeHashes, TextBlock, blocks, mix
from tillroll.session import saved

MARKED = 16
BUCKET_BYTES = 2 << 20
SUBTREE_SUFFIXES = 1 << 15


def prefix_groups(words: np.ndarray, places: np.ndarray, length: int, limit: int = SUBTREE_SUFFIXES) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of suffixes that share a prefix, each with the prefix's length; of at most ``limit``
    suffixes, unless they agree over ``length`` words."""
    waiting = [(places, 0)]
    while waiting:
        own, depth = waiting.pop()
        if len(own) <= limit or depth == length:
            yield own, depth
            continue
        following = words[own + depth]
        order = np.argsort(following, kind="stable")
        own, following = own[order], following[order]
        cuts = [0, *(np.flatnonzero(following[1:] != following[:-1]) + 1).tolist(), len(own)]
        begin = 0
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            # small neighbours share a tree, and with it the shorter prefix
            if b - begin > limit:
                if a > begin:
                    waiting.append((own[begin:a], depth))
                begin = a
            if b - a > limit:
                waiting.append((own[a:b], depth + 1))
                begin = b
        if begin < len(own):
            waiting.append((own[begin:], depth))


def subtree(words: np.ndarray, places: np.ndarray, depth: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a group in order, and how many words each shares with the one before, up to ``length``."""
    if depth == length:
        return places, np.where(np.arange(len(places)) > 0, length, 0)
    rows = words[places[:, None] + np.arange(depth, length)].astype(">u4")
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{4 * (length - depth)}")[:, 0], kind="stable")
    rows = rows[order]
    differs = rows[1:] != rows[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1) + depth, length)
    return places[order], np.concatenate([[0], shared])


def copied_windows(words: np.ndarray, places: np.ndarray, doc_id: np.ndarray, length: int, limit: int = SUBTREE_SUFFIXES) -> np.ndarray:
    """Which of the windows at ``places`` also start in a document with a smaller id."""
    row = np.empty(len(words) + 1, np.int64)
    row[places] = np.arange(len(places))
    found = np.zeros(len(places), bool)
    for group, depth in prefix_groups(words, places, length, limit):
        ordered, shared = subtree(words, group, depth, length)
        own = row[ordered]
        nodes = np.flatnonzero(shared < length)  # where a new deep node, or a single leaf, begins
        least = np.minimum.reduceat(doc_id[own], nodes)
        found[own] = doc_id[own] > np.repeat(least, np.diff(nodes, append=len(own)))
    return found


def _items(block: TextBlock) -> repeats.Items:
    starts, ends, first = block.words()
    codes = block.hashes().of(starts, ends)
    following = np.concatenate([codes, np.zeros(2, np.uint64)])
    local = mix(codes + following[1:-1] * np.uint64(3) + following[2:] * np.uint64(7))
    return repeats.Items(RangeHashes(codes), local, first)


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """All copied windows of ``docs`` as ranges: doc_id, first word of the first window, and their number."""
    pieces = saved(repeats.find_pieces(docs, _items, repeats.WindowRule(length, MARKED, within=False)), "pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in repeats.whole_marks(batches, BUCKET_BYTES):
            block = TextBlock(bucket.column("piece").combine_chunks())
            starts, ends, first = block.words()
            words = np.unique(block.hashes().of(starts, ends), return_inverse=True)[1]
            n = bucket.column("n").to_numpy()
            piece = np.repeat(np.arange(len(n)), n)
            window = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
            doc_id, start = bucket.column("doc_id").to_numpy()[piece], bucket.column("start").to_numpy()[piece] + window
            found = copied_windows(words, first[piece] + window, doc_id, length)
            yield repeats.runs(doc_id[found], start[found])

    treed = (repeats.piece_texts(docs, pieces.where("NOT copied"), TextBlock.words, length)
             .repartition("mark").sortWithinPartitions("mark").mapInArrow(run, repeats.RANGE))
    return pieces.where("copied").select("doc_id", "start", "n").unionByName(treed)


def remove_copies(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: its kept words joined by spaces, and how many words it had and lost."""
    docs = repeats.unique_documents(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            block = TextBlock(batch.column("text"))
            _, _, first = block.words()
            removed = repeats.covered(batch.column("ranges"), first, length)
            lost = np.diff(np.concatenate([[0], np.cumsum(removed)])[first])
            kept = []
            for text, a, b, n in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), first[:-1], first[1:], lost, strict=True):
                words = (text or b"").split()
                kept.append(b" ".join(compress(words, (~removed[a:b]).tolist()) if n else words))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(first), "n_removed": lost,
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            })

    return (repeats.with_ranges(docs, repeated_ranges(docs, length))
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
            .withColumn("doc_id", F.when(F.col("doc_id") != repeats.NULL_ID, F.col("doc_id"))))


def digests(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: words, removed words, and the digest of the words that are left."""
    return remove_copies(docs, length).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Windows that may repeat across a corpus, found without comparing all of them.

A window is a fixed number of consecutive items (bytes or words) of one document. In each window one
place is marked: where a hash of the few items there is smallest. Equal windows mark equal places, and
neighbouring windows mostly share theirs, so a document falls into short pieces, each the
windows around one mark. Two windows can only be equal if the items at their marks are, so only
pieces with the same ``mark`` hash have to meet:

* pieces that are equal as a whole are settled at once: all but the first are copies;
* pieces that share a mark but differ around it are undecided, and are compared window by window by
  the operator that asked;
* all others, most of a corpus, hold no repeated window.

A line that very many documents hold would bring all their pieces to one task. So marks that many
different pieces have are found first, and the windows around them travel one by one, each under a hash
of its own: they spread over all tasks, and only equal windows meet.

Tasks settle the copies among their own pieces before anything is shuffled, so a mark sends one row per
task, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_block import RangeHashes, TextBlock, blocks, mix
from tillroll.session import saved

#: A null id stands first in order, as in Spark's own sorting.
NULL_ID = -(1 << 63)
SETTLED_ROWS = 1 << 19
#: A mark is common if about so many different pieces have it, or this share of all pieces if that is more.
#: Tasks report marks that so many of their own pieces have.
COMMON_PIECES, COMMON_SHARE, REPORTED_PIECES = 20_000, 1e-6, 8
DECIDED_BYTES = 8 << 20
RANGE = "doc_id long, start long, n long"
_FIELDS = ["mark", "whole", "doc_id", "start", "n", "copied"]


@dataclass(frozen=True)
class Items:
    """The items of a block of texts: what hashes any range of them, a hash of the few items at each place,
    and where each text's items begin (one more entry than texts)."""

    hashes: RangeHashes
    local: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class WindowRule:
    """Which windows count as repeated.

    ``length`` items make a window, ``marked`` of them are hashed at its mark. A window repeats if it
    also starts in a document with a smaller id or, with ``within``, earlier in its own document.
    """

    length: int
    marked: int
    within: bool


def unique_documents(docs: DataFrame) -> DataFrame:
    """doc_id (never null) and text, one row per id: of texts that share an id, the smallest counts."""
    chosen = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), "text")
    if chosen.groupBy("doc_id").count().where("count > 1").isEmpty():
        return chosen
    return chosen.groupBy("doc_id").agg(F.min("text").alias("text"))


def cut_pieces(items: Items, rule: WindowRule, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each piece: hash of its mark, hash of all of it, its text, first window and number of windows.

    Around ``common`` marks every window is a piece of its own, and all of it is its mark.
    """
    width = rule.length - rule.marked + 1
    least = (items.local & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(items.local), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    sizes = np.diff(items.bounds)
    fits = np.maximum(sizes - rule.length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), fits)
    start = np.arange(len(text)) + np.repeat(items.bounds[:-1] - (np.cumsum(fits) - fits), fits)
    place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    n = np.diff(first, append=len(start))
    start, place, text = start[first], place[first], text[first]
    mark = items.hashes.of(place, place + rule.marked).view(np.int64)
    single = np.isin(mark, common)
    if single.any():
        times = np.where(single, n, 1)
        piece = np.repeat(np.arange(len(n)), times)
        start = start[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(times) - times, times)
        mark, text, single, n = mark[piece], text[piece], single[piece], np.where(single, 1, n)[piece]
    whole = items.hashes.of(start, start + n - 1 + rule.length).view(np.int64)
    return np.where(single, whole, mark), whole, text, start - items.bounds[text], n


def common_marks(docs: DataFrame, items: Callable[[TextBlock], Items], rule: WindowRule) -> np.ndarray:
    """Marks that very many different pieces have, from all documents; at most 1 / COMMON_SHARE of them.

    A task counts copies once, and reports the marks that several of its own pieces have. What a mark loses by
    tasks that do not report it is less than REPORTED_PIECES for each SETTLED_ROWS pieces of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def report() -> pa.RecordBatch:
            mark, whole = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            found, n = np.unique(mark[np.unique(whole, return_index=True)[1]], return_counts=True)
            often = n >= REPORTED_PIECES
            # the row without a mark counts all pieces
            return pa.record_batch({"mark": pa.array([None, *found[often].tolist()], pa.int64()),
                                    "pieces": pa.array([len(mark), *n[often].tolist()], pa.int64())})

        for batch in blocks(batches, "text"):
            held.append(cut_pieces(items(TextBlock(batch.column("text"))), rule, np.zeros(0, np.int64))[:2])
            if sum(len(x[0]) for x in held) > SETTLED_ROWS:
                yield report()
        if held:
            yield report()

    counts = saved(docs.select("text").mapInArrow(count, "mark long, pieces long").groupBy("mark").agg(F.sum("pieces").alias("pieces")), "marks")
    total = counts.where("mark IS NULL").agg(F.sum("pieces")).first()[0] or 0
    found = counts.where(F.col("mark").isNotNull() & (F.col("pieces") >= max(COMMON_PIECES, COMMON_SHARE * total))).select("mark").collect()
    return np.sort(np.array([row.mark for row in found], np.int64))


def copies(whole: np.ndarray, doc_id: np.ndarray, start: np.ndarray, rule: WindowRule) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together by place, and which of the ordered rows repeat an earlier one."""
    order = np.lexsort((start, doc_id, whole))
    key, doc = whole[order], doc_id[order]
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    if rule.within:
        return order, ~new
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, doc != doc[first]


def find_pieces(docs: DataFrame, items: Callable[[TextBlock], Items], rule: WindowRule) -> DataFrame:
    """All pieces that are not alone: doc_id, start and n of their windows, the mark, and whether they are copies.

    Pieces that are not copies share their mark with a different piece.
    """
    common = common_marks(docs, items, rule)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def settle() -> pa.RecordBatch:
            mark, whole, doc_id, start, n = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order, copied = copies(whole, doc_id, start, rule)
            mark, whole, doc_id, start, n = (x[order] for x in (mark, whole, doc_id, start, n))
            # a settled copy meets no other piece: it travels under a number of its own
            mark[copied] = mix(doc_id[copied].view(np.uint64) ^ mix(start[copied])).view(np.int64)
            return pa.record_batch([mark, whole, doc_id, start, n, copied], names=_FIELDS)

        for batch in blocks(batches, "text"):
            mark, whole, text, start, n = cut_pieces(items(TextBlock(batch.column("text"))), rule, common)
            held.append((mark, whole, batch.column("doc_id").to_numpy()[text], start, n))
            if sum(len(x[0]) for x in held) > SETTLED_ROWS:
                yield settle()
        if held:
            yield settle()

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_marks(batches, DECIDED_BYTES):
            mark, whole, doc_id, start, n, settled = (batch.column(c).to_numpy(zero_copy_only=False) for c in _FIELDS)
            order, copied = copies(whole, doc_id, start, rule)
            mark, whole, doc_id, start, n = (x[order] for x in (mark, whole, doc_id, start, n))
            copied = copied | settled[order]
            by_mark = np.argsort(mark, kind="stable")
            m, w = mark[by_mark], whole[by_mark]
            edges = np.flatnonzero(np.concatenate([[True], m[1:] != m[:-1]]))
            mixed = np.zeros(len(m), bool)
            mixed[by_mark] = np.repeat(np.minimum.reduceat(w, edges) != np.maximum.reduceat(w, edges), np.diff(edges, append=len(m)))
            kept = copied | mixed
            yield pa.record_batch([x[kept] for x in (doc_id, start, n, mark, copied)], names=["doc_id", "start", "n", "mark", "copied"])

    rows = ", ".join(f"{c} long" for c in _FIELDS[:-1])
    return (docs.mapInArrow(local, f"{rows}, copied boolean").repartition("mark").sortWithinPartitions("mark")
            .mapInArrow(across, f"{RANGE}, mark long, copied boolean"))


def whole_marks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Join batches sorted by mark to tables of about ``size`` bytes that no mark is split over."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            table = pa.Table.from_batches(held).combine_chunks()
            marks = table.column("mark").to_numpy()
            cut = int(np.searchsorted(marks, marks[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _lists(column: pa.Array, fields: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For a column of lists of structs: each struct's row, and its fields."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return np.repeat(np.arange(len(column)), sizes), [flat.field(f).to_numpy() for f in fields]


def piece_texts(docs: DataFrame, undecided: DataFrame, places: Callable[[TextBlock], tuple], length: int) -> DataFrame:
    """The text of every undecided piece, from its first window's first item to its last window's last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            block = TextBlock(batch.column("text"))
            starts, ends, first = places(block)
            row, (start, n, mark) = _lists(batch.column("pieces"), ["start", "n", "mark"])
            at = first[row] + start
            begin, end = starts[at], ends[at + n - 2 + length]
            data = block.data.tobytes()
            yield pa.record_batch({
                "mark": mark, "doc_id": batch.column("doc_id").to_numpy()[row], "start": start, "n": n,
                "piece": pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
            })

    lists = undecided.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "mark")).alias("pieces"))
    return (docs.join(lists.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "pieces")
            .mapInArrow(run, f"mark long, {RANGE}, piece binary"))


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every document with the list of its repeated window ranges (null if it has none)."""
    lists = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    return docs.join(lists.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "ranges")


def covered(column: pa.Array, first: np.ndarray, length: int) -> np.ndarray:
    """Which of all items of a block lie in the repeated windows listed for their texts."""
    row, (start, n) = _lists(column, ["start", "n"])
    begin = first[row] + start
    size = int(first[-1]) + 1
    return np.cumsum(np.bincount(begin, minlength=size) - np.bincount(begin + n - 1 + length, minlength=size))[:-1] > 0


def runs(doc_id: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Single windows put together to ranges."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return pa.record_batch({"doc_id": doc_id[first], "start": start[first], "n": np.diff(first, append=len(order))})

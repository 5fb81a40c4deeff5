"""Periodic runs: stretches of words that repeat with a fixed period, such as templates, lists and loops.

A run is a stretch of ``shortest`` words or more that holds its smallest period twice at least and that
neither neighbour continues. All runs of a text are found, whatever their period.

Periods are searched by octave, each on tiles of a size to match: boundaries lie so close that every run of
the octave crosses one, and the tile around a boundary reaches one octave further to both sides. At a boundary,
the Z-function of the text after it (how far the words one period on agree) and that of the text before it,
backwards, give the part of each run that the tile holds. Tiles are solved by themselves. Their fragments are
then shuffled by text and period, and fragments that touch are stitched to runs. So no key holds more than
the fragments of one text and one period, and texts that hold runs are the only ones that are moved.

Null and empty texts have no words. Rows with equal ids are searched one by one, and rows without an id as well.
A task holds one text and about 60 bytes for each of its words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_block import RangeHashes, TextBlock, blocks
from tillroll.session import saved

SHORTEST = 12
#: Pairs of a boundary and a period that are compared at a time.
_TILED = 1 << 21

FRAGMENT = pa.struct([("period", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
FRAGMENT_SQL = "struct<period: long, first: long, last: long>"
RUN_SQL = "struct<start: long, length: long, period: long>"


@lru_cache(maxsize=1)
def _prime_factor(size: int) -> np.ndarray:
    """A prime factor of every number below ``size``; of 0 and 1 the number itself."""
    found = np.arange(size)
    for i in range(2, int(size**0.5) + 1):
        if found[i] == i:
            found[i * i :: i] = i
    return found


class Words:
    """The words of a block of texts in a row: a code for each, hashes of any stretch, and the text's bounds."""

    def __init__(self, block: TextBlock):
        starts, ends, self.first = block.words()
        self.codes = block.hashes().of(starts, ends)
        self.hashes, self.short = RangeHashes(self.codes), self.codes.astype(np.uint32)
        sizes = np.diff(self.first)
        self.begin, self.end = np.repeat(self.first[:-1], sizes), np.repeat(self.first[1:], sizes)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self.hashes.of(a, a + length) == self.hashes.of(b, b + length)

    def extent(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words after (or before) ``a`` and ``b`` agree, up to ``most``: the Z-function at a boundary."""
        found = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            at = np.flatnonzero(found + step <= most)
            start = found[at] + step if back else -found[at]
            found[at] += step * self.same(a[at] - start, b[at] - start, np.full(len(at), step))
        return found


def primitive(words: Words, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the period after each place isn't itself periodic; otherwise a part of it is the smallest period."""
    left, found = period.copy(), np.ones(len(at), bool)
    factors = _prime_factor(1 << max(16, int(period.max(initial=0)).bit_length()))
    while (open_ := np.flatnonzero(found & (left > 1))).size:
        prime = factors[left[open_]]
        part = period[open_] // prime
        found[open_] = ~words.same(at[open_], at[open_] + part, period[open_] - part)
        left[open_] //= prime
    return found


def merged(period: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join fragments of equal period that touch."""
    order = np.lexsort((first, period))
    period, first, last = period[order], first[order], last[order]
    new = np.ones(len(order), bool)
    new[1:] = (period[1:] != period[:-1]) | (first[1:] > last[:-1])
    begins = np.flatnonzero(new)
    return period[begins], first[begins], np.maximum.reduceat(last, begins) if len(begins) else last


def solve_tiles(words: Words, octave: int, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The fragments of periods from 2^octave to twice that, for some tiles at a time.

    A fragment is a period and the places, from the first to before the last, whose words agree with the
    ones a period later.
    """
    low = 1 << octave
    periods = np.arange(low, 2 * low)
    wanted = np.maximum(periods, shortest - periods)  # places that agree in the shortest run of each period
    reach, spacing = max(2 * low, shortest), 1 << (int(wanted.min()).bit_length() - 1)
    boundaries = np.arange(0, len(words.codes), spacing)
    boundaries = boundaries[words.end[boundaries] - words.begin[boundaries] >= max(2 * low, shortest)]
    if not len(boundaries):
        return
    ahead = np.lib.stride_tricks.sliding_window_view(np.concatenate([words.short, np.zeros(2 * low, np.uint32)]), low)
    for part in np.array_split(boundaries, len(boundaries) * low // _TILED + 1):
        row, column = np.nonzero(ahead[part + low] == words.short[part, None])
        at, period, least = part[row], periods[column], wanted[column]
        inside = at + period < words.end[at]
        at, period, least = at[inside], period[inside], least[inside]
        begin, end = words.begin[at], words.end[at]
        # half of the places that have to agree lie on one side of the boundary at least
        after = (least + 1) // 2
        before = least - after + 1
        agree = np.zeros(len(at), bool)
        some = np.flatnonzero(at + period + after <= end)
        agree[some] = words.same(at[some], (at + period)[some], after[some])
        some = np.flatnonzero(~agree & (at - before >= begin))
        agree[some] = words.same((at - before)[some], (at - before + period)[some], before[some])
        chosen = np.flatnonzero(agree)
        chosen = chosen[primitive(words, at[chosen], period[chosen])]
        at, period, least, begin, end = at[chosen], period[chosen], least[chosen], begin[chosen], end[chosen]
        first = at - words.extent(at, at + period, np.minimum(reach, at - begin), back=True)
        last = at + words.extent(at, at + period, np.minimum(reach, end - at - period), back=False)
        whole = last - first >= least
        yield merged(period[whole], first[whole], last[whole])


def find_fragments(docs: DataFrame, shortest: int) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: its number of words, the fragments of its runs, and the text if it has any.

    ``plain_sha256`` is the digest of all words, joined by spaces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            block = TextBlock(batch.column("text"))
            words = Words(block)
            sizes = np.diff(words.first)
            found = [f for octave in range(int(sizes.max(initial=0)).bit_length() - 1) for f in solve_tiles(words, octave, shortest)]
            period, first, last = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), (), ())))
            order = np.argsort(first, kind="stable")
            period, first, last = period[order], first[order], last[order]
            begin = words.begin[first]
            bounds = np.searchsorted(first, words.first)
            parts = pa.StructArray.from_arrays([pa.array(period), pa.array(first - begin), pa.array(last - begin)], fields=list(FRAGMENT))
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(sizes, pa.int64()),
                "plain_sha256": [sha256(b" ".join((text or b"").split())).hexdigest() for text in texts],
                "fragments": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts),
                "text": pa.array([text if n else None for text, n in zip(texts, np.diff(bounds).tolist(), strict=True)], pa.binary()),
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, f"doc_id long, n_words long, plain_sha256 string, fragments array<{FRAGMENT_SQL}>, text binary")


def stitch(fragments: DataFrame, shortest: int) -> DataFrame:
    """The runs of each text from fragments, one a row: ``text_id``, ``period``, ``first`` and ``last``."""
    before = Window.partitionBy("text_id", "period").orderBy("first", "last")
    new = F.col("first") > F.coalesce(F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    pieces = fragments.withColumn("piece", new.cast("long")).withColumn("piece", F.sum("piece").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    whole = pieces.groupBy("text_id", "period", "piece").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    run = F.struct(F.col("first").alias("start"), (F.col("last") - F.col("first") + F.col("period")).alias("length"), "period")
    return whole.select("text_id", run.alias("run")).where(F.col("run.length") >= F.greatest(F.lit(shortest), 2 * F.col("period")))


def without_repeats(text: bytes, runs: list[dict]) -> bytes:
    """The words outside all runs and the first period of each, joined by spaces."""
    words = text.split()
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per row of ``docs``: all its runs by start and period, and its words without the repeated ones.

    Returns ``doc_id``, ``n_words``, ``runs``, ``plain_sha256`` (of all words), and ``collapsed``, the
    remaining words joined by spaces, which is null where the text has no run.
    """
    found = saved(find_fragments(docs, shortest).withColumn("text_id", F.monotonically_increasing_id()), "run-fragments")
    each = found.select("text_id", F.explode("fragments").alias("part")).select("text_id", "part.*")
    runs = stitch(each, shortest).groupBy("text_id").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    runs = runs.select("text_id", F.transform("runs", lambda run: run).cast(f"array<{RUN_SQL}>").alias("runs"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True)
            left = pa.array([without_repeats(text, own) for text, own in rows], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", left)

    periodic = found.where(F.size("fragments") > 0).join(runs, "text_id").select("doc_id", "n_words", "runs", "plain_sha256", "text")
    periodic = periodic.mapInArrow(collapse, periodic.schema)
    others = found.where(F.size("fragments") == 0).select("doc_id", "n_words", F.array().cast(f"array<{RUN_SQL}>").alias("runs"), "plain_sha256", "text")
    return periodic.unionByName(others).withColumnRenamed("text", "collapsed")


def digests(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per row of ``docs``: the number of runs, the longest one, and digests of all runs and of the remaining words."""
    found = find_runs(docs, shortest)
    longest = F.element_at(F.array_sort(F.transform("runs", lambda run: F.struct((-run.length).alias("less"), run.start.alias("start"), run.period.alias("period")))), 1)
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)), "\n")
    found = found.select("*", F.when(F.size("runs") > 0, longest).alias("longest"), F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").alias("listed"))
    length = -F.col("longest.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"),
        F.coalesce(F.sha2("collapsed", 256), "plain_sha256").alias("collapsed_sha256"))

"""Quality rules: counted text rules and a log-likelihood ratio against trusted text.

Two word models are counted over hashed one- and two-word sequences: one over all documents, one
over documents that people labelled as good and not as toxic. A document's score is the mean, over its sequences,
of the log of how much likelier each is in trusted text. Every document whose score lies below a
fixed threshold is rejected; nothing is drawn at random.

The word models take all documents and all trusted ones. All trusted ones set the threshold too, at the score
that all but ``lost_share`` of them reach, each scored by the counts of the others.

Null and empty texts have no words and fail the word-count rule. Repeated ids are judged row by
row. Without trusted documents only the counted rules apply. Toxic documents are not trusted, but
nothing here looks for them: they are kept if they pass the rules and the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.quantiles import exact_percentiles
from tillroll.llm.text_block import WHITESPACE, RangeHashes, TextBlock, blocks, mix, word_bytes
from tillroll.session import saved

BUCKETS = 1 << 16
WINDOW = 8
_SYMBOLS = ~word_bytes(b"#*$%&|<>")
_IN_WORD = word_bytes(WHITESPACE)
_NEWLINE = 10

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


@dataclass(frozen=True)
class QualityModel:
    """The log-likelihood ratio of each hashed sequence, and the lowest score that is kept."""

    ratios: np.ndarray
    threshold: float


class Words:
    """Word positions and hashes of a block, shared by the rules and the score."""

    def __init__(self, texts: pa.Array):
        self.block = TextBlock(texts)
        self.starts, self.ends, self.first = self.block.words()
        self.bytes = self.block.hashes()
        self.hashes = self.bytes.of(self.starts, self.ends)
        self.per_text = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.block)), self.per_text)

    def sequences(self) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of every single word and word pair, and the text it is in."""
        pairs = self.text[:-1] == self.text[1:]
        hashed = np.concatenate([self.hashes, mix(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])[pairs]])
        return (hashed % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([self.text, self.text[:-1][pairs]])


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _duplicate_lines(w: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    block = w.block
    breaks = np.flatnonzero(block.data == _NEWLINE)
    starts = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.bounds[1:]]))
    text = np.repeat(np.arange(len(block)), block.per_text(block.data == _NEWLINE) + 1)
    worded = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends, text = starts[worded], ends[worded], text[worded]
    _, first = np.unique(_of_text(w.bytes.of(starts, ends), text), return_index=True)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def _repeated_words(w: Words) -> np.ndarray:
    """Per text, words inside eight-word windows that the text holds twice or more."""
    at = np.arange(max(0, len(w.hashes) - WINDOW + 1))
    at = at[w.text[at] == w.text[at + WINDOW - 1]]
    keys = _of_text(RangeHashes(w.hashes).of(at, at + WINDOW), w.text[at])
    order = np.argsort(keys)
    again = np.zeros(len(at) + 1, bool)
    again[1:-1] = keys[order[1:]] == keys[order[:-1]] if len(at) else again[1:-1]
    found = at[order[again[1:] | again[:-1]]]
    depth = np.bincount(found, minlength=len(w.hashes) + 1) - np.bincount(found + WINDOW, minlength=len(w.hashes) + 1)
    return np.bincount(w.text[np.cumsum(depth)[:-1] > 0], minlength=len(w.block))


def measures(w: Words, min_words: int, max_repeated_percent: int) -> dict[str, np.ndarray]:
    inside = _IN_WORD[w.block.data]
    n_words, repeated = w.per_text, _repeated_words(w)
    return {
        "n_words": n_words,
        "word_chars": w.block.per_text(inside & (w.block.data & 0xC0 != 0x80)),
        "n_symbols": w.block.per_text(_SYMBOLS[w.block.data]),
        "n_dup_lines": _duplicate_lines(w),
        "n_repeat_words": repeated,
        "base_failed": (n_words < min_words) | (100 * repeated > max_repeated_percent * n_words),
    }


def scores(w: Words, ratios: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each text's sequences; 0 for a text without words."""
    bucket, text = w.sequences()
    total = np.bincount(text, weights=ratios[bucket], minlength=len(w.block))
    return total / np.maximum(np.bincount(text, minlength=len(w.block)), 1)


def scores_without_own(w: Words, totals: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Each text's score as if it had not been counted among the trusted ones, all of which ``trusted`` counts."""
    bucket, text = w.sequences()
    keys, place, own = np.unique(text.astype(np.int64) * BUCKETS + bucket, return_inverse=True, return_counts=True)
    length = np.bincount(text, minlength=len(w.block))
    others = np.maximum(trusted[keys % BUCKETS] - own, 0)
    ratios = np.log((others + 1) / (np.maximum(trusted.sum() - length[keys // BUCKETS], 0) + BUCKETS)) - np.log((totals[keys % BUCKETS] + 1) / (totals.sum() + BUCKETS))
    return np.bincount(text, weights=ratios[place], minlength=len(w.block)) / np.maximum(length, 1)


def _trusted(labels: DataFrame) -> DataFrame:
    """The ids labelled good and never bad or toxic."""
    toxic = F.coalesce(F.max(F.col("toxic").cast("int")), F.lit(0)) if "toxic" in labels.columns else F.lit(0)
    return (labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), toxic.alias("toxic"))
            .where("quality = 1 AND toxic = 0").select(F.col("doc_id").cast("long").alias("doc_id")))


def _count(texts: DataFrame) -> np.ndarray:
    """How often the texts hold the sequences of each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in blocks(batches, "text"):
            totals += np.bincount(Words(batch.column("text")).sequences()[0], minlength=BUCKETS)
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": seen, "n": totals[seen]})

    # one row per bucket at most
    counts = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(BUCKETS)
    totals[counts.bucket] = counts.n
    return totals


def fit(docs: DataFrame, labels: DataFrame, lost_share: float = 0.005) -> QualityModel:
    """Count both word models over ``docs`` and set the threshold on the trusted documents.

    Every trusted document counts for the model and for the threshold; its own words are taken out of the counts
    that it is scored by.
    """
    good = _trusted(labels)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # the trusted ids grow with the input, so they are dealt to the tasks by id and not sent to all
    totals, trusted = _count(texts), _count(texts.join(good.hint("shuffle_hash"), "doc_id"))
    if not trusted.sum():
        return QualityModel(np.zeros(BUCKETS), -np.inf)
    ratios = np.log((trusted + 1) / (trusted.sum() + BUCKETS)) - np.log((totals + 1) / (totals.sum() + BUCKETS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores_without_own(Words(batch.column("text")), totals, trusted)})

    # all texts are scored where they are; only ids and scores move. They are saved, since percentiles read them twice
    reached = saved(texts.mapInArrow(score, "doc_id long, score double").join(good, "doc_id").select(F.lit(0).alias("all"), "score"), "trusted-scores")
    threshold = exact_percentiles(reached, ["all"], "score", [lost_share]).first()
    return QualityModel(ratios, -np.inf if threshold is None else threshold.q[0])


def judge(docs: DataFrame, model: QualityModel, min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """One row per document: the counted measures, the score, and whether it is kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            w = Words(batch.column("text"))
            found, score = measures(w, min_words, max_repeated_percent), scores(w, model.ratios)
            kept = ~found["base_failed"] & (score >= model.threshold)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **found, "kept": kept, "score": score})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, f"doc_id long, {MEASURES}, kept boolean, score double"))


def keep_good(docs: DataFrame, model: QualityModel, min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """The documents that are kept, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            w = Words(batch.column("text"))
            failed = measures(w, min_words, max_repeated_percent)["base_failed"]
            yield batch.filter(pa.array(~failed & (scores(w, model.ratios) >= model.threshold)))

    return docs.mapInArrow(run, docs.schema)

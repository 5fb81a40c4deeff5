"""Language identification word by word, for texts that switch between languages.

A linear-chain conditional random field labels every word of a text. What speaks for a language is a word's
affixes, the letter groups in it and how often each language's texts use it (the lexicon); learned
transitions say how readily one language follows another. Forward-backward over the whole text gives each
word its probabilities, and the text gets the language with the largest mean, which is its score.

The lexicon counts the words of all labelled texts. The field is trained on a sample of them: ``max_texts``
stretches of at most ``STRETCH`` words, as many of each language as there are, with the stretches of different
languages in turn, so that there are switches to learn from.

Words are letters in a row, in any script and case. Null texts and texts without a letter are ``und``, with
score 0, and so is everything if no text is labelled. Rows with equal ids are labelled one by one.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text_block import RangeHashes, blocks, mix

UNKNOWN = "und"
STRETCH = 40
#: Weights of letter groups and affixes, and words of the lexicon, are told apart by so many buckets each.
BUCKETS = 1 << 16
_AFFIX, _GRAMS = (1, 2, 3), (2, 3)
_EDGE = 1  # stands before and after each word


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: 2 for letters, 1 for marks, which belong to the letters around them."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(i))[0], 0) for i in range(sys.maxunicode + 1)], np.uint8)


class Words:
    """The words of some texts, in lower case: which text each is in, and what the distinct ones look like."""

    def __init__(self, texts: list[str | None]):
        lower = [(text or "").lower() for text in texts]
        codes = np.frombuffer(" ".join([*lower, ""]).encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *(len(text) + 1 for text in lower)])
        kind = _letters()[codes]
        change = np.flatnonzero(np.diff(np.concatenate([[0], kind > 0, [0]])))
        starts, ends = change[::2], change[1::2]
        upto = np.concatenate([[0], np.cumsum(kind == 2)])
        lettered = upto[ends] > upto[starts]
        starts, ends = starts[lettered], ends[lettered]
        self.text = np.searchsorted(bounds, starts, "right") - 1
        keys = RangeHashes(mix(codes.astype(np.uint64) + np.uint64(1))).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        keys, sample, self.word = np.unique(keys, return_index=True, return_inverse=True)
        self.lexicon = (keys % np.uint64(BUCKETS)).astype(np.int64)
        self.codes, self.starts, self.ends = codes, starts[sample], ends[sample]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the distinct words, in any order: the word, the bucket and the weight of each letter group and affix."""
        sizes = self.ends - self.starts
        own = np.repeat(np.arange(len(sizes)), sizes + 2)
        first = np.cumsum(sizes + 2) - sizes - 2
        place = np.arange(len(own)) - first[own]
        codes = np.full(len(own) + max(_GRAMS), _EDGE, np.uint64)
        inner = np.flatnonzero((place > 0) & (place <= sizes[own]))
        codes[inner] = self.codes[self.starts[own[inner]] + place[inner] - 1]

        def bucket(at: np.ndarray, size: int, kind: int) -> np.ndarray:
            found = np.full(len(at), kind, np.uint64)
            for i in range(size):
                found = found * np.uint64(0x100000001B3) + codes[at + i]
            return (mix(found) % np.uint64(BUCKETS)).astype(np.int64)

        words, buckets, weights = [], [], []
        for size in _AFFIX:
            some = np.flatnonzero(sizes >= size)
            for kind, at in ((size, first[some] + 1), (10 + size, first[some] + 1 + sizes[some] - size)):
                words.append(some), buckets.append(bucket(at, size, kind)), weights.append(np.ones(len(some)))
        for size in _GRAMS:
            at = np.flatnonzero(place + size <= sizes[own] + 2)
            words.append(own[at]), buckets.append(bucket(at, size, 20 + size)), weights.append(1 / np.sqrt(sizes[own[at]]))
        return tuple(np.concatenate(x) for x in (words, buckets, weights))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the words up to each one, and those after it, say about its language; and the scores as likelihoods.

    Texts follow each other in ``scores`` and begin where ``fresh`` is set. The words are laid out in a grid whose
    rows are worked on together: products of transitions lead from row to row, so a text of n words takes about
    the root of n steps, however the words are spread over texts.
    """
    n, labels = scores.shape
    steps = max(1, int(n**0.5))
    rows = -(-n // steps)
    likely = np.ones((rows * steps, labels))
    likely[:n] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -20))
    begins = np.ones(rows * steps, bool)
    begins[:n] = fresh
    likely, begins = likely.reshape(rows, steps, labels), begins.reshape(rows, steps)
    move = np.exp(transitions - transitions.max())
    moves = np.stack([move, np.ones_like(move)])  # a new text forgets the one before it
    chosen = begins.astype(np.int64)

    across = np.broadcast_to(np.eye(labels), (rows, labels, labels))
    for i in range(steps):
        across = across @ moves[chosen[:, i]] * likely[:, i, None]
        across = across / across.sum(axis=(1, 2), keepdims=True)
    entry, leave = np.ones((rows, labels)), np.ones((rows, labels))
    for row in range(1, rows):
        entry[row] = entry[row - 1] @ across[row - 1]
        entry[row] /= entry[row].sum()
    for row in range(rows - 2, -1, -1):
        leave[row] = across[row + 1] @ leave[row + 1]
        leave[row] /= leave[row].sum()
    before, after = np.empty_like(likely), np.empty_like(likely)
    for i in range(steps):
        entry = np.einsum("ri,rij->rj", entry, moves[chosen[:, i]]) * likely[:, i]
        entry /= entry.sum(axis=1, keepdims=True)
        before[:, i] = entry
    for i in range(steps - 1, -1, -1):
        after[:, i] = leave
        leave = np.einsum("rij,rj->ri", moves[chosen[:, i]], likely[:, i] * leave)
        leave /= leave.sum(axis=1, keepdims=True)
    return tuple(x.reshape(-1, labels)[:n] for x in (before, after, likely))


def _shares(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights of the field over ``languages``, and how much each bucket of the lexicon speaks for each of them."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """How much each distinct word speaks for each language."""
        word, bucket, weight = features
        found = self.lexicon[words.lexicon] @ self.trust
        for i in range(len(self.languages)):
            found[:, i] += np.bincount(word, weight * self.weights[bucket, i], minlength=len(found))
        return found

    def label_words(self, words: Words) -> np.ndarray:
        """The probability of each language for each word."""
        if not len(words.text):
            return np.zeros((0, len(self.languages)))
        scores = self.scores(words, words.features())[words.word]
        before, after, _ = forward_backward(scores, self.transitions, np.diff(words.text, prepend=-1) > 0)
        return _shares(before * after)

    def label_texts(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and its mean probability over all words."""
        words = Words(texts)
        if not self.languages or not len(words.text):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        chances = self.label_words(words)
        n = np.bincount(words.text, minlength=len(texts))
        means = np.stack([np.bincount(words.text, column, minlength=len(texts)) for column in chances.T], axis=1) / np.maximum(n, 1)[:, None]
        return [self.languages[i] if some else UNKNOWN for i, some in zip(means.argmax(axis=1).tolist(), n > 0, strict=True)], np.clip(means.max(axis=1), 0, 1)


def train(texts: list[str], labels: list[str], lexicon: dict[str, np.ndarray], rounds: int = 60, seed: int = 5) -> LanguageModel:
    """Fit the field to labelled stretches by gradient ascent on the likelihood of their labels."""
    languages = sorted(lexicon)
    counts = np.stack([lexicon[name] for name in languages], axis=1) if languages else np.zeros((BUCKETS, 0))
    # a word seen once or twice says little
    odds = np.log((counts + 3 * counts.sum(axis=0) / max(counts.sum(), 1)) / np.maximum(counts.sum(axis=0), 1))
    odds -= odds.mean(axis=1, keepdims=True) if languages else 0
    size = len(languages)
    model = LanguageModel(languages, odds, np.zeros((BUCKETS, size)), 0.3 * np.eye(size), np.eye(size))
    order = np.random.default_rng(seed).permutation(len(texts))
    words = Words([texts[i] for i in order])
    if size < 2 or not len(words.text):
        return model
    truth = np.array([languages.index(labels[i]) for i in order])[words.text]
    # three stretches follow each other as one text
    fresh = np.diff(words.text // 3, prepend=-1) > 0
    features, n = words.features(), len(truth)
    told = np.zeros((n, size))
    told[np.arange(n), truth] = 1
    goes_on = np.flatnonzero(~fresh)
    moved = np.zeros((size, size))
    np.add.at(moved, (truth[goes_on - 1], truth[goes_on]), 1)
    moments = {name: [0.0, 0.0] for name in ("weights", "trust", "transitions")}
    for step in range(1, rounds + 1):
        scores = model.scores(words, features)[words.word]
        before, after, likely = forward_backward(scores, model.transitions, fresh)
        missed = told - _shares(before * after)
        by_word = np.stack([np.bincount(words.word, column, minlength=len(words.lexicon)) for column in missed.T], axis=1)
        word, bucket, weight = features
        pairs = before[goes_on - 1, :, None] * np.exp(model.transitions) * (likely * after)[goes_on, None]
        slopes = {
            "weights": np.stack([np.bincount(bucket, weight * column[word], minlength=BUCKETS) for column in by_word.T], axis=1) - 0.1 * model.weights,
            "trust": model.lexicon[words.lexicon].T @ by_word,
            "transitions": moved - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) - model.transitions,
        }
        for name, slope in slopes.items():
            m = moments[name]
            m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope**2
            change = 0.05 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
            setattr(model, name, getattr(model, name) + change)
    return model


def count_lexicon(labelled: DataFrame) -> dict[str, np.ndarray]:
    """How often each language's texts use the words of each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for name, own in totals.items():
                seen = np.flatnonzero(own)
                yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()), "bucket": seen, "n": own[seen]})
            totals.clear()

        for batch in blocks(batches, "text"):
            words = Words(batch.column("text").to_pylist())
            names = batch.column("lang").to_pylist()
            known = sorted(set(names))
            codes = np.array([known.index(name) for name in names])[words.text] * BUCKETS + words.lexicon[words.word]
            for name, own in zip(known, np.bincount(codes, minlength=len(known) * BUCKETS).reshape(-1, BUCKETS), strict=True):
                totals[name] = totals.get(name, 0) + own
            if len(totals) > 50:
                yield from counted()
        yield from counted()

    rows = labelled.select("lang", "text").mapInArrow(run, "lang string, bucket long, n long")
    # one row per language and bucket at most
    counts = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    found = {name: np.zeros(BUCKETS) for name in counts["lang"].unique()}
    for name, own in counts.groupby("lang"):
        found[name][own["bucket"]] = own["n"]
    return found


def sample_stretches(labelled: DataFrame, max_texts: int) -> tuple[list[str], list[str]]:
    """A stretch of at most STRETCH words from each of ``max_texts`` texts, and the languages of these texts."""
    spread = F.xxhash64("text")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("spread"))
    # at most max_texts rows
    chosen = (labelled.select("lang", spread.alias("spread")).distinct().withColumn("turn", turn).where(F.col("turn") <= max_texts)
              .orderBy("turn", "spread", "lang").limit(max_texts))

    def cut(words: Column) -> Column:
        parts = F.greatest(F.lit(1), F.ceil(F.size(words) / STRETCH)).cast("int")
        return F.array_join(F.slice(words, F.pmod(F.hash(F.size(words)), parts) * STRETCH + 1, F.lit(STRETCH)), " ")

    texts = labelled.withColumn("spread", spread).join(F.broadcast(chosen.select("lang", "spread")), ["lang", "spread"]).dropDuplicates(["lang", "spread"])
    stretch = F.get(F.transform(F.array(F.split("text", r"\s+")), cut), F.lit(0))
    rows = texts.select("lang", "spread", stretch.alias("stretch")).orderBy("lang", "spread").collect()
    return [row.stretch for row in rows], [row.lang for row in rows]


def fit(docs: DataFrame, max_texts: int = 3000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows that have both."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
    return train(*sample_stretches(labelled, max_texts), count_lexicon(labelled))


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row, with ``lang_pred`` and ``score``."""
    kept = docs.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "read_text"):
            languages, scores = model.label_texts(batch.column("read_text").to_pylist())
            yield pa.record_batch([*(batch.column(i) for i in range(len(keep))), pa.array(languages, pa.string()), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*keep, F.col("text").alias("read_text")).mapInArrow(run, f"{types}, lang_pred string, score double")

"""Token counts under a unigram model, by dynamic programming over a trie of distinct words.

A text's tokens are the cheapest cut of each of its words into vocabulary pieces. Costs are fixed
whole numbers, so sums are exact; of equally cheap cuts the one with fewest tokens counts. Distinct words are put in
a trie, and the cheapest cost of every prefix is worked out once, however many words share it; where a
word ends, its count is stored. Words rarely share more than their first few hundred bytes, so longer ones carry on
alone from the costs that the trie has there. Bytes that no piece covers count as one token each.

The vocabulary is a sentencepiece file. It lists pieces by frequency but without usable
probabilities, so a piece costs the logarithm of its place in the list (Zipf's law). Words are what
stands between ASCII white space, with the vocabulary's word mark before them.

Null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_block import RangeHashes, TextBlock, WordCodes, blocks

COUNTED_BYTES = 8 << 20
TRIE_WORDS = 1 << 15
#: Bytes of a word that the trie holds, and how many of the rest are looked up at a time.
TRIE_DEPTH, STRETCH = 512, 1 << 13
WORD_MARK = "▁"

# a cost and a number of tokens in one number: the least sum is the cheapest cut, with fewest tokens
_COUNT_BITS = 24
_ONE = 1
_UNREACHED = np.int64(1) << 62


def piece_costs(model_file: str) -> tuple[list[str], np.ndarray]:
    """The vocabulary's text pieces, most frequent first, and the cost of each."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    numbers = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    numbers.sort(key=lambda i: (-model.get_score(i), i))
    return [model.id_to_piece(i) for i in numbers], np.round(1000 * np.log(np.arange(2, len(numbers) + 2))).astype(np.int64)


class PieceTrie:
    """Counts the pieces of words."""

    def __init__(self, pieces: list[str], costs: np.ndarray):
        block = TextBlock(pa.array(pieces))
        hashes = block.hashes().of(block.bounds[:-1], block.bounds[1:])
        order = np.argsort(hashes)
        self.hashes, self.steps = hashes[order], (costs[order] << _COUNT_BITS) + _ONE
        self.lengths = np.unique(np.diff(block.bounds))
        self.maybe = np.zeros(1 << 22, bool)  # tells most strings that are no piece at a glance
        self.maybe[hashes & np.uint64(len(self.maybe) - 1)] = True
        self.stray = (int(costs.max()) * 2 << _COUNT_BITS) + _ONE

    def _steps(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(hashes.shape, _UNREACHED)
        likely = np.nonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
        asked = hashes[likely]
        place = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        found[likely] = np.where(self.hashes[place] == asked, self.steps[place], _UNREACHED)
        return found

    def _count_sorted(self, words: list[str]) -> np.ndarray:
        """Counts for sorted words. Level by level, each distinct prefix is one node of the trie."""
        block = TextBlock(pa.array(words))
        sums, starts, sizes = block.hashes(), block.bounds[:-1], np.diff(block.bounds)
        depth_kept = int(self.lengths.max()) + 1
        best = np.full((depth_kept, len(words)), _UNREACHED)
        best[0] = 0
        counts, open_words = np.zeros(len(words), np.int64), np.arange(len(words))
        deepest = max(TRIE_DEPTH, depth_kept)
        for depth in range(1, min(int(sizes.max(initial=0)), deepest) + 1):
            open_words = open_words[sizes[open_words] >= depth]
            at = starts[open_words]
            prefix = sums.of(at, at + depth)
            new = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            node = open_words[new]
            lengths = self.lengths[self.lengths <= depth]
            ends = np.broadcast_to(starts[node] + depth, (len(lengths), len(node)))
            steps = self._steps(sums.of(ends - lengths[:, None], ends))
            before = best[((depth - lengths) % depth_kept)[:, None], node[None, :]]
            reached = np.where(steps < _UNREACHED, before + np.minimum(steps, _UNREACHED - 1), _UNREACHED).min(axis=0, initial=_UNREACHED)
            reached = np.minimum(reached, best[(depth - 1) % depth_kept, node] + self.stray)
            best[depth % depth_kept, open_words] = reached[np.cumsum(new) - 1]
            ended = open_words[sizes[open_words] == depth]
            counts[ended] = best[depth % depth_kept, ended] & ((1 << _COUNT_BITS) - 1)
        for word in np.flatnonzero(sizes > deepest):
            before = [int(best[depth % depth_kept, word]) for depth in range(deepest - depth_kept + 1, deepest + 1)]
            counts[word] = self._carry_on(sums, int(starts[word]) + deepest, int(block.bounds[word + 1]), before)
        return counts

    def _carry_on(self, sums: RangeHashes, at: int, end: int, best: list[int]) -> int:
        """The count of a word that ends at ``end``, given the least costs of its prefixes up to ``at``."""
        kept = len(best)
        for begin in range(at, end, STRETCH):
            ends = np.arange(begin, min(end, begin + STRETCH)) + 1
            steps = self._steps(sums.of(ends - self.lengths[:, None], ends)).T
            place, piece = np.nonzero(steps < _UNREACHED)
            lengths, costs = self.lengths[piece].tolist(), steps[place, piece].tolist()
            first = 0
            for last in np.cumsum(np.bincount(place, minlength=len(ends))).tolist():
                least = best[-1] + self.stray
                for i in range(first, last):
                    least = min(least, best[-lengths[i]] + costs[i])
                best.append(least)
                first = last
            best = best[-kept:]
        return best[-1] & ((1 << _COUNT_BITS) - 1)

    def count(self, words: list[str]) -> np.ndarray:
        """The number of pieces of each word."""
        order = sorted(range(len(words)), key=words.__getitem__)
        counts = np.zeros(len(words), np.int64)
        for k in range(0, len(order), TRIE_WORDS):
            part = order[k : k + TRIE_WORDS]
            counts[part] = self._count_sorted([words[i] for i in part])
        return counts


@lru_cache(maxsize=2)
def _counter(model_file: str) -> WordCodes:
    trie = PieceTrie(*piece_costs(model_file))
    # what is kept for each word is one number, its count
    return WordCodes(lambda words: (trie.count([WORD_MARK + w for w in words]).astype(np.uint32), np.ones(len(words), np.int64)))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, n_words and n_tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", COUNTED_BYTES):
            at = 0
            for counts, first in _counter(model_file).encode_texts(batch.column("text")):
                upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                doc_id = batch.column("doc_id").slice(at, len(first) - 1)
                yield pa.record_batch({"doc_id": doc_id, "n_words": np.diff(first), "n_tokens": np.diff(upto[first])})
                at += len(doc_id)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")

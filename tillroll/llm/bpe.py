"""Byte-pair encoding and decoding with an index of pair occurrences.

Texts are normalised and split into pre-tokens as the vocabulary file says. The distinct
pre-tokens of a block of documents are then encoded together: their symbols lie in one array, an index
maps each adjacent pair to all its positions, and merges are applied in ascending rank, each to all
its positions at once. A merge touches only the pairs beside it, whose index entries are updated.

A file of the `tokenizers` library with a BPE model, a byte-level alphabet and a word-end suffix is
expected; its path is an argument. Special tokens found in a text keep their ids. Null and empty
texts have no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tillroll.llm.text_block import WordCodes, blocks

#: Text whose distinct words are encoded together.
ENCODED_BYTES = 8 << 20


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b if b in printable else 256 + others.index(b)) for b in range(256)]


class PairVocabulary:
    """Merge ranks and ids of a BPE vocabulary file, and how it cuts texts into pre-tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = []
        for pair in model["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merges.append((self.ids[left], self.ids[right], self.ids[left + right]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # other characters are cut by the library that wrote the file, whose tables say what a letter is
        self.ascii = re.compile(split["pattern"]["Regex"].replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9"))
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.split = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        letters = _byte_letters()
        self.inner = np.array([self.ids[c] for c in letters], np.int32)
        self.last = np.array([self.ids[c + self.suffix] for c in letters], np.int32)
        # the pair of every merge as one number, in ascending order, with its rank
        self.left, self.right, self.merged = (np.array(x, np.int32) for x in zip(*merges, strict=True))
        codes = _pair(self.left, self.right)
        self.rank_of = np.argsort(codes).astype(np.int32)
        self.codes = codes[self.rank_of]

    def pre_tokens(self, word: str) -> list[str | int]:
        """The pre-tokens of a piece of text without white space at its ends; ids of special tokens."""
        if self.cut_special and "<|" in word:
            parts = self.cut_special.split(word)
            return [x for i, part in enumerate(parts) for x in ([self.special[part]] if i % 2 else self._split(part))]
        return self._split(word)

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii.findall(text.lower())
        return [piece for piece, _ in self.split.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the pre-tokens, merged together by ascending rank, and how many each has."""
        data = [t.encode() for t in pre_tokens]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        ends = np.cumsum(sizes)
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        after = np.arange(1, len(raw) + 1, dtype=np.int32)
        before = np.arange(-1, len(raw) - 1, dtype=np.int32)
        after[ends - 1] = before[ends - sizes] = -1

        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(places: np.ndarray) -> None:
            """Add the pairs that begin at these positions, if they can merge, to the index."""
            codes = _pair(symbols[places], symbols[after[places]])
            found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            real = self.codes[found] == codes
            ranks, places = self.rank_of[found[real]], places[real]
            if len(ranks) > 1:
                order = np.argsort(ranks, kind="stable")
                ranks, places = ranks[order], places[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)] if len(ranks) else [0]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rank = int(ranks[a])
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(places[a:b])

        index(np.flatnonzero(after >= 0).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            lists = where.pop(rank)
            places = np.sort(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            left, right = self.left[rank], self.right[rank]
            following = after[places]
            # an earlier merge may have used either symbol
            places = places[(symbols[places] == left) & (following >= 0) & (symbols[following] == right)]
            if left == right:
                places = _apart(places, after)
            if not len(places):
                continue
            used = after[places]
            symbols[places], symbols[used] = self.merged[rank], -1
            beyond = after[places] = after[used]
            linked = beyond >= 0
            before[beyond[linked]] = places[linked]
            earlier = before[places]
            earlier = earlier[earlier >= 0]
            index(np.concatenate([places[linked], earlier[symbols[earlier] != self.merged[rank]]]))
        left_over = symbols >= 0
        counts = np.concatenate([[0], np.cumsum(left_over)])
        return symbols[left_over].astype(np.uint32), counts[ends] - counts[ends - sizes]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words, and how many each has; each distinct pre-token is encoded once."""
        split = [self.pre_tokens(w) for w in words]
        distinct = dict.fromkeys(t for parts in split for t in parts if isinstance(t, str))
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        ids, sizes = self.encode(list(distinct)) if distinct else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        # special tokens follow the pre-tokens, one id each
        special = list(self.special.values())
        number |= {i: len(distinct) + k for k, i in enumerate(special)}
        ids, sizes = np.concatenate([ids, np.array(special, np.uint32)]), np.concatenate([sizes, np.ones(len(special), np.int64)])
        places = np.fromiter((number[t] for parts in split for t in parts), np.int64)
        per_word = np.fromiter(map(len, split), np.int64, len(split))
        own = sizes[places]
        upto = np.concatenate([[0], np.cumsum(own)])
        source = np.repeat((np.cumsum(sizes) - sizes)[places] - upto[:-1], own) + np.arange(upto[-1])
        bounds = upto[np.concatenate([[0], np.cumsum(per_word)])]
        return ids[source], np.diff(bounds)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of a symbol's overlapping pairs with itself, every second one from the left."""
    chosen, used = [], -1
    for at, following in zip(places.tolist(), after[places].tolist(), strict=True):
        if at != used:
            chosen.append(at)
            used = following
    return np.array(chosen, np.int32)


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[PairVocabulary, WordCodes]:
    vocabulary = PairVocabulary(path)
    return vocabulary, WordCodes(vocabulary.encode_words)


def encode(docs: DataFrame, vocabulary_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The token ids of every document: doc_id, the columns in ``keep``, and tokens."""
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, F.col("text").alias("encoded_text"))
    kept = chosen.drop("encoded_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "encoded_text", ENCODED_BYTES):
            at = 0
            for ids, bounds in _loaded(vocabulary_file)[1].encode_texts(batch.column("encoded_text")):
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                own = batch.slice(at, len(tokens))
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], tokens], [*own.schema.names[:-1], "tokens"])
                at += len(tokens)

    return chosen.mapInArrow(run, StructType([*kept.schema.fields, StructField("tokens", ArrayType(IntegerType()))]))


def decode(ids: np.ndarray, vocab: PairVocabulary) -> str:
    """The tokens' own strings, joined by spaces, as the vocabulary names no other decoder."""
    return " ".join(map(vocab.tokens.__getitem__, ids.tolist()))


def digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, codes = _loaded(vocabulary_file)
        for batch in blocks(batches, "text", ENCODED_BYTES):
            texts = [ids[a:b] for ids, bounds in codes.encode_texts(batch.column("text"))
                     for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": list(map(len, texts)),
                "ids_sha256": [hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in texts],
                "decoded_sha256": [hashlib.sha256(decode(t, vocab).encode()).hexdigest() for t in texts],
            })

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))

"""Token-id files: Parquet lists of ids that training jobs can read selectively.

Documents are sorted by id over ranges, encoded, closed with an end id and written by Spark. Each
file holds a range of documents in ascending order:

* ``tokens`` is dictionary-encoded, so frequent and rare ids alike take as many bits as the number of
  distinct ids needs; ``doc_id`` and ``n_tokens`` are delta-encoded.
* Row groups and pages are small, and pages carry an index. A reader that filters on ``doc_id`` skips
  to the pages that hold it, and one that asks for ``n_tokens`` alone reads no ids.

Null and empty texts hold the end id only. Rows with equal ids stay beside each other, in any order;
a null id comes first.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.text_block import WordCodes, blocks

ENCODED_BYTES = 8 << 20
_MARK = "|"
_JOINED = 200
#: A word that ends in punctuation after a letter or digit.
_CLOSED = re.compile(r"(.*[A-Za-z0-9])([!#$%&*,.]+)", re.DOTALL)

#: How the files are laid out; names are those of Parquet's own settings.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 128 << 10,
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}


class LibraryEncoder:
    """Encodes texts with a tokenizer file of the `tokenizers` library, without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.mark = self._ids([_MARK])[0]
        self.codes = WordCodes(self.encode_words)
        probe = ["Two", "words,", "it's", "3rd", "..."]
        closed = ["word", ".", "it's", ",", "3rd", "!!", "B2", ".###", "x", "$%&*"]
        self.by_part = self._ids(["".join(closed[i : i + 2]) for i in range(0, len(closed), 2)]) == [
            a + b for a, b in zip(self._ids(closed[::2]), self._ids(closed[1::2]), strict=True)]
        self.by_word = len(self.mark) == 1 and self._ids(["  ".join(probe) + "\n"])[0] == sum(self._ids(probe), [])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has. Closing punctuation is encoded apart, if the
        tokenizer does so too: there are far fewer words without it."""
        if not self.by_part:
            return self._encode_parts(words)
        split = [m.groups() if (m := _CLOSED.fullmatch(w)) else (w,) for w in words]
        number = {part: i for i, part in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        ids, sizes = self._encode_parts(list(number))
        per_word = np.fromiter(map(len, split), np.int64, len(split))
        part = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(per_word.sum()))
        own = sizes[part]
        upto = np.concatenate([[0], np.cumsum(own)])
        source = np.repeat((np.cumsum(sizes) - sizes)[part] - upto[:-1], own) + np.arange(upto[-1])
        return ids[source], np.diff(upto[np.concatenate([[0], np.cumsum(per_word)])])

    def _encode_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the strings, and how many each has. They go to the library many at a time, with a
        mark between them that tells their ids apart; those that hold the mark go alone."""
        alone = [i for i, w in enumerate(words) if _MARK in w]
        marked = set(alone)
        joined = [i for i in range(len(words)) if i not in marked]
        texts = ["".join(f"{words[i]} {_MARK} " for i in joined[k : k + _JOINED]) for k in range(0, len(joined), _JOINED)]
        found = [np.array(ids, np.uint32) for ids in self._ids(texts)]
        flat = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.flatnonzero(flat == self.mark[0])
        sizes = np.diff(ends, prepend=-1) - 1
        single = self._ids([words[i] for i in alone])
        ids = np.concatenate([flat[flat != self.mark[0]], np.array(sum(single, []), np.uint32)])
        sizes = np.concatenate([sizes, np.array(list(map(len, single)), np.int64)])
        place = np.empty(len(words), np.int64)
        place[joined + alone] = np.arange(len(words))
        offsets, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
        upto = np.cumsum(sizes)
        source = np.repeat(offsets - (upto - sizes), sizes) + np.arange(upto[-1] if len(upto) else 0)
        return ids[source], sizes

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of blocks of texts. A tokenizer that drops white space encodes each distinct word once."""
        if self.by_word:
            yield from self.codes.encode_texts(texts)
            return
        found = self._ids(pc.fill_null(texts, "").to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        yield np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=2)
def _encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Encode every document, append ``end_id``, and write the ids to ``folder`` in ascending order of id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", ENCODED_BYTES):
            at = 0
            for ids, bounds in _encoder(tokenizer_file).encode_texts(batch.column("text")):
                closed = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(closed.astype(np.int32)))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(tokens)), "n_tokens": np.diff(bounds), "tokens": tokens,
                })
                at += len(tokens)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, "doc_id long, n_tokens long, tokens array<int>").write.options(**LAYOUT).parquet(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (the number of ids before it), n_tokens and ids_crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            flat = tokens.flatten().to_numpy().astype("<u4")
            bounds = np.cumsum([0, *pc.list_value_length(tokens).to_pylist()])
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(bounds), "ids_crc32": pa.array(crcs, pa.int64()),
                "file": batch.column("file"), "row": batch.column("row"),
            })

    files = spark.read.schema("doc_id long, n_tokens long, tokens array<int>").parquet(folder)
    found = (files.select("doc_id", "tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
             .mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, file string, row long"))
    # one row per file; their order is that of the ids they hold
    totals = (files.select("doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"))
              .groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min(F.struct("doc_id")).alias("least")))
    by_file = Window.orderBy("least", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", F.coalesce(F.sum("total").over(by_file), F.lit(0)).alias("before"))
    in_file = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (found.join(before, "file")
            .select("doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).alias("start"), "n_tokens", "ids_crc32"))

import hashlib
import os
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import ODD_TEXTS, odd_documents
from tillroll.llm import bpe

TEXTS = [*ODD_TEXTS, "aaaa aaaaaaa AaAa zzzz", "it's they'll 'tis I'D ΟΔΥΣΣΕΥΣ Σ", "<|endoftext|>a<|startoftext|> <|endoftext", "Å é   x y İ ß ŉ",
         "don't''' 12345 ½ ٣٤ ́start", "hello world 한국어 Ǆ"]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_tokenizers_library(spark, data_dir, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    docs = odd_documents(spark, texts)
    tokens = {r.doc_id: r.tokens for r in bpe.encode(docs, vocabulary_file).collect()}
    digests = {r.doc_id: r for r in bpe.digests(docs, vocabulary_file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tokens[i] == ids, text
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark, vocabulary_file):
    assert bpe.digests(odd_documents(spark).limit(0), vocabulary_file).count() == 0


def test_every_character_as_the_library_cuts_it(vocabulary_file):
    library, own = Tokenizer.from_file(vocabulary_file), bpe.PairVocabulary(vocabulary_file)
    characters = [chr(i) for i in range(0x21, 0x110000) if unicodedata.category(chr(i)) not in ("Cs", "Cn", "Co") and not chr(i).isspace()]
    for at in range(0, len(characters), 20_000):
        words = [f"a{c}b" for c in characters[at : at + 20_000]]
        cut = [own.pre_tokens(word) for word in words]
        ids, sizes = own.encode([part for parts in cut for part in parts])
        ends = np.cumsum(sizes)[np.cumsum([len(parts) for parts in cut]) - 1]
        expected = [found.ids for found in library.encode_batch(words, add_special_tokens=False)]
        assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


def test_regular_words_keep_their_own_ids(spark, vocabulary_file):
    """Two Thue-Morse words, which simple hashes take for equal."""
    order = [bin(i).count("1") % 2 for i in range(2048)]
    text = "".join("ab"[x] for x in order) + " " + "".join("ba"[x] for x in order)
    found = bpe.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary_file).first()
    assert found.tokens == Tokenizer.from_file(vocabulary_file).encode(text, add_special_tokens=False).ids

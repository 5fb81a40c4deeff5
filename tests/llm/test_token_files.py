import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import ODD_TEXTS, odd_documents
from tillroll.llm import token_files


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_what_the_library_encodes(spark, data_dir, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "a|b | || c", "|", "it's 'tis <|endoftext|>x"]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    docs = odd_documents(spark, texts).repartition(5)
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, folder, 2)
    found = {r.doc_id: r for r in token_files.read_index(spark, folder).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_layout(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(odd_documents(spark), path, folder, 2)
    group = pq.ParquetFile(glob.glob(f"{folder}/*.parquet")[-1]).metadata.row_group(0)
    doc_id, n_tokens, tokens = (group.column(i) for i in range(3))
    assert "DELTA_BINARY_PACKED" in doc_id.encodings and "DELTA_BINARY_PACKED" in n_tokens.encodings
    assert tokens.has_dictionary_page and tokens.has_offset_index and doc_id.has_column_index


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(odd_documents(spark).limit(0), path, str(tmp_path / "tokens"), 2)
    assert token_files.read_index(spark, str(tmp_path / "tokens")).count() == 0

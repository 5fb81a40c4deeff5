"""Plain versions of the text rules, one document at a time, and small odd tables to run them on."""

import re

ODD_TEXTS = [
    None, "", " \n\t ", "a", "one\ntwo\none\n\n one\nthree\r\none", "word " * 60, "x" * 5000,
    "ünï çødé  and\x0btabs\tand no-break 　 wide " * 9, "日本語 の 文章 " * 12, "a b c d e f g h i j " * 7,
    "the quick brown fox jumps over the lazy dog and runs far away from the old house near the river bank today",
    "the quick brown fox jumps over the lazy dog and runs far away from the old house near the river bank today",
    "#### **** $$ %% && || <tag> # * " * 4, "\x00 null bytes \x00 inside", "🙂🙃 emoji 🙂🙃 " * 15,
]


def odd_documents(spark, texts=ODD_TEXTS, extra=True):
    rows = [(i, t, "en", None if i % 3 else "s", 7.5) for i, t in enumerate(texts)]
    # the last columns have the names of results
    schema = "doc_id long, text string, lang string, source string, n_words double"
    return spark.createDataFrame(rows if extra else [r[:4] for r in rows], schema if extra else schema.rpartition(",")[0])


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

import hashlib
import re

from tests.llm.brute_force import ODD_TEXTS, odd_documents
from tillroll.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=10):
    words, hit, found = normal(text), set(), set()
    for item, item_text in items:
        parts = normal(item_text)
        for i in range(max(1, len(parts) - window + 1) if parts else 0):
            part = parts[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(item)
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_equals_plain_version(spark):
    question = "The QUICK brown-fox jumps over the lazy dog, and runs far away from the old house."
    items = [(0, question), (10, question + " More words follow here now."), (2, None), (3, ""), (4, "emoji 🙂🙃"), (5, "..."),
             (6, "ünï çødé"), (9, "word word word")]
    texts = [*ODD_TEXTS, "xthe quick", question.upper(), f"Before. {question} After {question}", "overthe lazy dog"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_documents(spark, texts)
    expected = {i: plain(t, [(str(a), b) for a, b in items]) for i, t in enumerate(texts)}
    for size in (64 << 20, 40):  # one automaton, and one for each few items
        found = decontaminate.find_passages(docs, benchmark, max_benchmark_bytes=size).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in found} == expected
    hit = next(r for r in found if r.doc_id == len(ODD_TEXTS) + 2)
    data = texts[hit.doc_id].encode()
    assert normal(data[hit.hits[0].start : hit.hits[0].end].decode())[:3] == ["the", "quick", "brown"]
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.schema == docs.schema and {r.doc_id for r in clean.collect()} == {i for i, x in expected.items() if not x[4]}


def test_empty_benchmark_and_documents(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(docs, none).where("contaminated").count() == 0
    assert decontaminate.find_passages(docs.limit(0), none).count() == 0


def test_items_without_an_id(spark):
    question = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(None, question), (None, None), (1, "other words")], "item_id long, text string")
    docs = odd_documents(spark, [f"Before {question} after", "nothing here", f"other words {question}"])
    nothing, other = (hashlib.sha256(x).hexdigest() for x in (b"", b"1"))
    for size in (64 << 20, 20):
        found = {r.doc_id: tuple(r)[1:6] for r in decontaminate.find_passages(docs, benchmark, max_benchmark_bytes=size).collect()}
        assert found == {0: (12, 10, 0, nothing, True), 1: (2, 0, 0, nothing, False), 2: (12, 12, 1, other, True)}
        assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark, max_benchmark_bytes=size).collect()] == [1]

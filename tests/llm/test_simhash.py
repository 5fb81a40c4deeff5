import random

import numpy as np
import xxhash

from tests.llm.brute_force import ODD_TEXTS, odd_documents, words
from tillroll.llm import simhash
from tillroll.llm.components import connected_components


def plain_fingerprint(text):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(w[i : i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def test_equals_plain_version(spark, data_dir):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts += [t + " and one more word" for t in texts[-60:]]
    docs = odd_documents(spark, texts)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints, 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_within_many_tiles():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(120)},
                    key=lambda x: (x % 2, x.bit_count()))
    key = np.array([x % 2 for x in prints])
    root = simhash.link_within(key, np.array(prints, np.uint64), 3)
    plain = plain_groups(dict(enumerate(prints)), -1)
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if key[i] == key[j] and (x ^ y).bit_count() <= 3 and plain[j] < plain[i]:
                    plain[i], changed = plain[j], True
    assert root.tolist() == [plain[i] for i in range(len(prints))]


def test_components(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] + [(7, 7), (300, 250)]
    group = {x: x for p in pairs for x in p if p[0] != p[1]}
    for _ in group:
        for a, b in pairs:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(group.items())


def test_empty_and_null_ids(spark):
    docs = odd_documents(spark)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, "same words here and there"), (3, "same words here and there"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(nulls).collect()} == {(None, None), (3, 3)}
    assert simhash.drop_near_duplicates(nulls).count() == 3

import os
import random

from tests.llm.brute_force import ODD_TEXTS, odd_documents, words
from tillroll.llm import token_counts


def plain_count(word, costs, stray):
    data = word.encode()
    best = [(0, 0)]
    for end in range(1, len(data) + 1):
        ways = [(best[end - 1][0] + stray, best[end - 1][1] + 1)]
        ways += [(best[a][0] + costs[data[a:end]], best[a][1] + 1) for a in range(max(0, end - 64), end) if data[a:end] in costs]
        best.append(min(ways))
    return best[-1][1]


def test_equals_plain_version(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, numbers = token_counts.piece_costs(path)
    costs = {p.encode(): int(c) for p, c in zip(pieces, numbers, strict=True)}
    stray = 2 * int(numbers.max())
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    known = {w: plain_count("▁" + w, costs, stray) for t in texts for w in words(t)}
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(odd_documents(spark, texts), path).collect()}
    assert found == {i: (len(words(t)), sum(known[w] for w in words(t))) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(odd_documents(spark).limit(0), path).count() == 0


def test_long_words():
    """Made-up words that share long beginnings, and one of a megabyte, which takes seconds."""
    pieces, numbers = token_counts.piece_costs(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    trie = token_counts.PieceTrie(pieces, numbers)
    costs = {p.encode(): int(c) for p, c in zip(pieces, numbers, strict=True)}
    rng = random.Random(8)
    long = "".join(rng.choices([*pieces[:5000], "語", "🙂", "\x01"], k=4000))
    texts = [long[:n] for n in (100, 300, 500, 511, 512, 513, 600, 9000)] + [long[:700] + "x", "語" * 700, "a" * 512, "a" * 513]
    assert trie.count(texts).tolist() == [plain_count(t, costs, 2 * int(numbers.max())) for t in texts]
    assert trie.count(["語" * 350_000])[0] in (350_000, 3 * 350_000)

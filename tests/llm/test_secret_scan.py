"""All credentials in this file are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from tests.llm.brute_force import ODD_TEXTS, odd_documents
from tillroll.llm import secret_scan

ASSIGN = re.compile(r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
                    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_rules_equal_plain_version(spark, data_dir):
    texts = [*ODD_TEXTS, "é token = \"abcdefgh12345678\" é", "toKen:short token=longenough", "ſecret=abcdefghijk", "AKIAAKIA AKIAABCDEFGHIJKL",
             "password password=token=secret12345", "é" * 9 + "0123456789abcdef" * 3, "api_key = apikey=0123456789"]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    found, model = secret_scan.train_on_rules(odd_documents(spark, texts))
    rows = {r.doc_id: r for r in secret_scan.report(found, model).collect()}
    for i, text in enumerate(texts):
        expected = plain_spans(text)
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in expected)
        counts = tuple(sum(k == kind for _, k, _ in expected) for kind in range(3))
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == counts, text
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(rows[i].spans.split(","))
    assert secret_scan.report(found.limit(0), model).count() == 0


def made_up_findings(rng, n):
    """Contexts with random keys (secrets) and with host names, versions or dates (none)."""
    contexts, labels = [], []
    for i in range(n):
        before = "".join(rng.choices("abcdefghij klmno", k=24)).encode()
        if i % 2:
            value = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=rng.randrange(20, 40)))
        else:
            value = rng.choice(["mail{}.example.com", "release-{}.0.1-beta", "2024-{}-12T10.00", "section_{}_of_chapter"]).format(rng.randrange(99))
        contexts.append(before + value.encode().ljust(secret_scan.AFTER, b"\0"))
        labels.append(i % 2)
    return contexts, np.array(labels)


def test_network_on_held_out_findings():
    rng = random.Random(2)
    model = secret_scan.train(*made_up_findings(rng, 1500))
    contexts, labels = made_up_findings(rng, 600)
    found = model.probabilities(contexts) >= model.threshold
    assert found[labels == 1].mean() > 0.9 and found[labels == 0].mean() < 0.05


def test_secret_at_the_end_of_a_long_address(spark):
    rng = random.Random(4)

    def key():
        return "".join(rng.choices("0123456789abcdef", k=30))

    def address(parts):
        return "/".join(f"mail{rng.randrange(99)}.example.com/section_{rng.randrange(99)}_of_chapter" for _ in range(parts))

    texts = [f"It says token = {key()} here." for _ in range(400)] + [f"It says {address(1 + i % 4)} here." for i in range(400)]
    _, model = secret_scan.train_on_rules(odd_documents(spark, texts))
    harmless = [f"Look at {address(parts)} today." for parts in (2, 5, 1000) for _ in range(20)]
    signed = [text.replace(" today", f"/{key()} today") for text in harmless]
    found = [[len(secret_scan.spans(secret_scan.candidates(text.encode()), model)) for text in some] for some in (signed, harmless)]
    assert np.mean(found[0]) > 0.9 and np.mean(found[1]) < 0.05


def test_no_value_is_both_learned_and_held_out(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices("0123456789abcdef", k=30)) for _ in range(60)]
    texts = [f"{before} token = {key} here." for key in keys for before in ("It says", "Then came the")] + [f"See page{i}.example.com now." for i in range(60)]
    rows = secret_scan.findings_by_rule(secret_scan.find_candidates(odd_documents(spark, texts))).collect()
    contexts, labels, held = secret_scan.shown([bytes(row.context) for row in rows], [row.secret for row in rows])
    assert len(contexts) == 2 * 3 * 60 + 60 and labels.sum() == 360
    for value in [*keys, *(f"page{i}.example.com" for i in range(60))]:
        assert len({h for one, h in zip(contexts, held, strict=True) if value.encode() in one}) == 1
    assert 0.4 < held.mean() < 0.6  # each half of the network judges what the other one learns


def test_every_finding_is_learned_and_judged(spark, monkeypatch):
    """12,000 made-up keys and as many harmless strings, more than one shard."""
    rng = random.Random(8)
    texts = [" ".join(f"token = {rng.randbytes(15).hex()} is page{rng.randrange(10**6)}.example.com" for _ in range(100)) for _ in range(120)]
    counted = []
    whole = secret_scan.whole_network
    monkeypatch.setattr(secret_scan, "whole_network", lambda *given: counted.append(given[2:4]) or whole(*given))
    _, model = secret_scan.train_on_rules(odd_documents(spark, texts))
    [(labels, counts)] = counted
    assert counts[labels == 0].sum() == 12_000 and counts[labels == 1].sum() == 36_000
    assert 0 < model.threshold < 1


def test_stretches_do_not_change_scores(monkeypatch):
    contexts, labels = made_up_findings(random.Random(5), 300)
    model = secret_scan.train(contexts, labels, epochs=1)
    whole = model.logits(contexts)
    assert np.allclose(whole, np.concatenate([model.logits([one]) for one in contexts]))
    monkeypatch.setattr(secret_scan, "STRETCH", 7)
    assert np.allclose(whole, model.logits(contexts))


def test_redaction(spark):
    text = "é password = hunter2hunter2 and 0123456789abcdef0123456789abcdef."
    docs = odd_documents(spark, [*ODD_TEXTS, text])
    model = secret_scan.train([], np.zeros(0))
    kept = secret_scan.redact(docs, model)
    assert kept.schema == docs.schema
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts.pop(len(ODD_TEXTS)) == "é password = [secret] and [secret]."
    assert texts == dict(enumerate(ODD_TEXTS))


def test_long_text_full_of_findings():
    """A made-up text of 6 MB takes seconds, since findings are compared with their neighbours only."""
    text = b"deadbeef" * 5 + b" a1b2c3d4e5f6g7 token=abcdefgh12345678 "
    found = secret_scan.candidates(text * 75_000)
    assert len(found) == 3 * 75_000 and {one["kind"] for one in found} == {"hex", "assign", "learned"}

import random

import corpus_pipeline
from tests.llm.brute_force import odd_documents
from tests.llm.test_decontaminate import plain as plain_passages
from tests.llm.test_secret_scan import plain_spans
from tillroll.llm import secret_scan


def test_every_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.dtypes
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        if name != "tokens":
            assert docs.dtypes == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    sizes = [len(x) for x in kept.values()]
    assert sizes == sorted(sizes, reverse=True) and 500 < sizes[-1] < 1000
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    clean = kept["benchmark passages"]
    assert not any(plain_passages(clean[i].text, items)[4] for i in sorted(clean)[:60])
    assert not any(plain_spans(r.text) for r in kept["secrets"].values())
    assert all(r.n_chars == len(r.text) for r in kept["secrets"].values())
    assert all(r.tokens and r.lang for r in kept["tokens"].values())


def test_whole_run_on_odd_tables(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_every_secret_sets_the_threshold_of_redaction(spark, monkeypatch):
    """5,000 made-up keys, each shown three times, and as many harmless strings."""
    rng = random.Random(9)
    texts = [" ".join(f"token = {rng.randbytes(15).hex()} is page{rng.randrange(10**6)}.example.com" for _ in range(100)) for _ in range(50)]
    counted, whole = [], secret_scan.whole_network
    monkeypatch.setattr(secret_scan, "whole_network", lambda *given: counted.append(given[2:4]) or whole(*given))
    docs = odd_documents(spark, texts).selectExpr("*", "length(text) AS n_chars")
    redacted = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    [(labels, counts)] = counted
    assert counts[labels == 1].sum() == 15_000 and counts[labels == 0].sum() == 5_000
    assert all(r.text.count("token = [secret] is") == 100 for r in redacted)

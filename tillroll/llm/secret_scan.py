"""Secret scans: rules, and a character convolutional network over every candidate in its context.

Three rules find secrets by their form: values assigned to a telling name, access keys and long
hexadecimal runs. What they find always stands. Other strings that mix letters and digits are
candidates too; a small network reads each one whole, however long, with the text around it and
adds those that look like the labelled findings.

Every labelled finding of every document counts, for training and for the threshold. The network has two halves. Each
half learns from one half of the values and judges the other, so that no value is judged by what has learned it.
These verdicts calibrate the scores; a candidate is reported from the highest probability at which ``recall``
of all known secrets are still found. Findings are dealt to tasks in shards; each task
trains on its shards, and after every round the networks of all shards are averaged.

Null and empty texts hold nothing. Rows with equal ids are scanned one by one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_block import blocks
from tillroll.session import saved

RULES = {
    "assign": (re.compile(rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 8),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"([0-9a-f]{32,})"), 32),
}
LEARNED = "learned"
KINDS = [*RULES, LEARNED]
_MIXED = re.compile(rb"[A-Za-z0-9+/_.=-]{12,}")
_DIGIT, _LETTER = re.compile(rb"[0-9]"), re.compile(rb"[A-Za-z]")

#: Bytes that the network reads on either side of a value, besides all of the value itself.
BEFORE, AFTER = 24, 8
_CLASSES = 40
FILTER, FILTERS = 5, 24
#: Places that are filtered at a time, so that memory does not grow with the length of a value.
STRETCH = 1 << 14
#: Findings that one network learns from in a row before it is averaged with the others, about.
SHARD = 5000
#: Findings that are read at a time in training; secrets are shown behind the harmless strings among them.
CHUNK = 1024
#: Scores are counted in steps of this width to calibrate them.
_GRID = 0.01

FOUND = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64()), ("context", pa.binary())])
FOUND_SQL = "array<struct<kind: string, start: long, end: long, value: long, context: binary>>"


def _byte_classes() -> np.ndarray:
    """Letters by name in lower case, digits alike, other bytes in a few groups; capitals are marked apart."""
    table = np.full(256, 37, np.uint8)
    for i in range(26):
        table[97 + i] = table[65 + i] = 1 + i
    table[48:58], table[32], table[10], table[128:] = 27, 28, 28, 29
    for i, c in enumerate(b"=:\"'/+_-"):
        table[c] = 30 + min(i, 6)
    table[0] = 0
    return table


#: A byte's code is twice its class, and one more for a capital; from the value's start on, _IN_VALUE is added.
_CODE = 2 * _byte_classes()
_CODE[65:91] += 1
_IN_VALUE, _BETWEEN = 128, 255


def _code_rows() -> np.ndarray:
    """What the filters see of each code: its class, whether the value has begun, and whether it is a capital."""
    codes = np.arange(256)
    rows = np.zeros((256, _CLASSES), np.float32)
    rows[codes, np.minimum(codes % _IN_VALUE // 2, _CLASSES - 3)] = 1
    rows[:, -2], rows[:, -1] = codes >= _IN_VALUE, codes % 2
    return rows


_ROWS = _code_rows()


def candidates(text: bytes) -> list[dict]:
    """Everything in a text that may be a secret, in bytes; ``value`` is where the secret itself begins."""
    found, taken = [], []
    for kind, (pattern, least) in RULES.items():
        for m in pattern.finditer(text):
            if m.end(1) - m.start(1) >= least:
                found.append({"kind": kind, "start": m.start(), "end": m.end(), "value": m.start(1)})
                taken.append((m.start(), m.end()))
    taken.sort()
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for m in _MIXED.finditer(text):
        before = bisect_left(starts, m.end())
        free = not before or reach[before - 1] <= m.start()
        if free and _DIGIT.search(m[0]) and _LETTER.search(m[0]):
            found.append({"kind": LEARNED, "start": m.start(), "end": m.end(), "value": m.start()})
    for one in found:
        at, end = one["value"], one["end"]
        one["context"] = text[max(0, at - BEFORE) : at].rjust(BEFORE, b"\0") + text[at : end + AFTER].ljust(end - at + AFTER, b"\0")
    return found


def encode_contexts(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all contexts in a row, with _BETWEEN after each, and where each context begins."""
    first = np.cumsum([0, *(len(c) + 1 for c in contexts)])[:-1]
    codes = _CODE[np.frombuffer(b"\0".join([*contexts, b""]), np.uint8)]
    for start, context in zip(first.tolist(), contexts, strict=True):
        codes[start + BEFORE : start + len(context)] += _IN_VALUE
        codes[start + len(context)] = _BETWEEN
    return codes, first


@dataclass
class SecretModel:
    """A convolution, the largest answer of each filter, and a logistic layer with calibrated output."""

    kernel: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.1

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """Each filter's answer at every place; minus infinity where it would reach into another context."""
        tables = _ROWS @ self.kernel.reshape(FILTER, _CLASSES, -1).astype(np.float32)
        tables[:, _BETWEEN] = -np.inf
        places = len(codes) - FILTER + 1
        found = tables[0][codes[:places]]
        for i in range(1, FILTER):
            found += tables[i][codes[i : i + places]]
        return found + self.bias

    def logits(self, contexts: list[bytes]) -> np.ndarray:
        if not contexts:
            return np.zeros(0)
        codes, first = encode_contexts(contexts)
        best = np.zeros((len(contexts), len(self.bias)))
        for at in range(0, len(codes) - FILTER + 1, STRETCH):
            answers = self.answers(codes[at : at + STRETCH + FILTER - 1])
            a, b = np.searchsorted(first, at, "right") - 1, np.searchsorted(first, at + len(answers))
            best[a:b] = np.maximum(best[a:b], np.maximum.reduceat(answers, np.maximum(first[a:b] - at, 0), axis=0))
        return best @ self.weights + self.offset

    def tops(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer in every context, and its place."""
        best, top = np.full((len(first), len(self.bias)), -np.inf), np.zeros((len(first), len(self.bias)), np.int64)
        ends = [*first[1:].tolist(), len(codes)]
        for at in range(0, len(codes) - FILTER + 1, STRETCH):
            answers = self.answers(codes[at : at + STRETCH + FILTER - 1])
            for i in range(np.searchsorted(first, at, "right") - 1, np.searchsorted(first, at + len(answers))):
                start = max(int(first[i]) - at, 0)
                part = answers[start : ends[i] - at]
                place = part.argmax(axis=0)
                found = np.take_along_axis(part, place[None], axis=0)[0]
                better = found > best[i]
                best[i, better], top[i, better] = found[better], at + start + place[better]
        return best, top

    def probabilities(self, contexts: list[bytes]) -> np.ndarray:
        return self.calibrated(self.logits(contexts))

    def calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -30, 30)))


def half_of(context: bytes) -> int:
    """Which half of the network judges a finding, by its value alone; the other half learns from it."""
    return zlib.crc32(context[BEFORE:-AFTER]) % 2


class Learner:
    """Half of the network while it learns by gradient descent."""

    def __init__(self, parameters: np.ndarray):
        self.parameters, self.moments, self.steps, self.seen = parameters, [0.0, 0.0], 0, 0

    def network(self) -> SecretModel:
        kernel, rest = self.parameters[: -2 * FILTERS - 1].reshape(-1, FILTERS), self.parameters[-2 * FILTERS - 1 :]
        return SecretModel(kernel, rest[:FILTERS], rest[FILTERS:-1], float(rest[-1]))

    def learn(self, contexts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> None:
        model = self.network()
        codes, first = encode_contexts(contexts)
        best, top = model.tops(codes, first)
        best = np.maximum(best, 0)
        error = weights * (1 / (1 + np.exp(-np.clip(best @ model.weights + model.offset, -30, 30))) - labels) / len(labels)
        back = error[:, None] * model.weights * (best > 0)
        seen = _ROWS[codes[top[..., None] + np.arange(FILTER)]].reshape(*top.shape, -1)  # what each filter answered to
        slope = np.concatenate([np.einsum("bf,bfk->kf", back, seen).ravel(), back.sum(0), best.T @ error, [error.sum()]])
        self.steps, self.seen = self.steps + 1, self.seen + len(labels)
        self.moments = [0.9 * self.moments[0] + 0.1 * slope, 0.999 * self.moments[1] + 0.001 * slope * slope]
        self.parameters = self.parameters - 0.01 * (self.moments[0] / (1 - 0.9**self.steps)) / (np.sqrt(self.moments[1] / (1 - 0.999**self.steps)) + 1e-8)


def untrained(seed: int = 7) -> list[np.ndarray]:
    """The parameters that both halves of the network start from."""
    rng = np.random.default_rng(seed)
    return [np.concatenate([rng.normal(0, 0.1, FILTER * _CLASSES * FILTERS), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), [0.0]]) for _ in range(2)]


def teach(learners: list[Learner], contexts: list[bytes], labels: np.ndarray, halves: np.ndarray, weights: np.ndarray, passes: int = 1) -> None:
    """Each half learns from the findings that the other one judges; ``weights`` are those of harmless strings and secrets."""
    rng = np.random.default_rng(1)
    for half, learner in enumerate(learners):
        rows = np.flatnonzero(halves != half)
        for _ in range(passes if len(rows) else 0):
            rng.shuffle(rows)
            for batch in np.array_split(rows, max(1, len(rows) // 64)):
                learner.learn([contexts[i] for i in batch], labels[batch], weights[labels[batch].astype(int)])


def judged(parameters: list[np.ndarray], contexts: list[bytes], halves: np.ndarray) -> np.ndarray:
    """The score of each finding by the half that has not learned it, rounded down to the grid."""
    scores = np.zeros(len(contexts))
    for half, found in enumerate(parameters):
        scores[halves == half] = Learner(found).network().logits([contexts[i] for i in np.flatnonzero(halves == half)])
    return np.floor(scores / _GRID)


def whole_network(parameters: list[np.ndarray], steps: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> SecretModel:
    """Both halves as one network, calibrated on how many secrets and harmless strings have each score."""
    a, b = (Learner(found).network() for found in parameters)
    model = SecretModel(np.hstack([a.kernel, b.kernel]), np.concatenate([a.bias, b.bias]), np.concatenate([a.weights, b.weights]) / 2, (a.offset + b.offset) / 2)
    n_secrets = counts[labels == 1].sum()
    if not 0 < n_secrets < counts.sum():
        return model  # nothing to tell apart: no candidate reaches the threshold
    asked, share = steps * _GRID, counts / counts.sum()
    # the labels, drawn in a little from 0 and 1, keep the calibration finite
    truth = np.where(labels == 1, 1 - 1 / (n_secrets + 2), 1 / (counts.sum() - n_secrets + 2))
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = share * (1 / (1 + np.exp(-np.clip(slope * asked + shift, -30, 30))) - truth)
        slope, shift = slope - 0.05 * float((error * asked).sum()), shift - 0.05 * float(error.sum())
    model.scale = (max(slope, 1e-3), shift)
    order = np.argsort(asked[labels == 1])
    reached = np.cumsum(counts[labels == 1][order])
    lowest = asked[labels == 1][order][np.searchsorted(reached, int((1 - recall) * n_secrets), "right")]
    model.threshold = float(model.calibrated(lowest))
    return model


def _weights(harmless: int, secrets: int) -> np.ndarray:
    """Both labels weigh the same in all, however many findings each has."""
    return (harmless + secrets) / (2 * np.maximum([harmless, secrets], 1))


def train(contexts: list[bytes], labels: np.ndarray, recall: float = 0.98, epochs: int = 12) -> SecretModel:
    """A network trained on labelled findings at hand."""
    labels, halves = np.asarray(labels, int), np.array([half_of(one) for one in contexts], int)
    learners = [Learner(start) for start in untrained()]
    teach(learners, contexts, labels, halves, _weights((labels == 0).sum(), (labels == 1).sum()), epochs)
    parameters = [one.parameters for one in learners]
    return whole_network(parameters, judged(parameters, contexts, halves), labels, np.ones(len(labels)), recall)


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id and all candidates of each document, with the places in code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows = []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                found = candidates(text or b"")
                if found and not text.isascii():
                    upto = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
                    for one in found:
                        for place in ("start", "end", "value"):
                            one[place] = int(upto[one[place]])
                rows.append(found)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "found": pa.array(rows, pa.list_(FOUND))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, found {FOUND_SQL}")


def findings_by_rule(found: DataFrame) -> DataFrame:
    """All labelled findings: what rules match is a secret, other candidates are not. ``place`` is a hash of where each is."""
    each = found.select("doc_id", F.explode("found").alias("one")).select("doc_id", "one.*")
    return each.select(F.xxhash64("doc_id", "start", "kind").alias("place"), "context", (F.col("kind") != LEARNED).cast("int").alias("secret"))


def shown(found: list[bytes], secret: list[int]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What the network sees of labelled findings, the labels, and the half that judges each.

    Each secret is shown a second time without the text before it, so that the network learns how
    secrets look and not only what announces them, and a third time at the end of a harmless string,
    as in signed addresses, so that a harmless beginning does not speak for what follows. One half judges all three,
    and the harmless string.
    """
    contexts = [(one, 0, half_of(one)) for one, is_secret in zip(found, secret, strict=True) if not is_secret]
    beginnings = [[one for one, _, half in contexts if half == wanted] for wanted in (0, 1)]
    for i, one in enumerate([one for one, is_secret in zip(found, secret, strict=True) if is_secret]):
        half = half_of(one)
        contexts += [(one, 1, half), (b"\0" * BEFORE + one[BEFORE:], 1, half)]
        if some := beginnings[half]:
            contexts.append((some[i % len(some)][:-AFTER] + b"/=.-_"[i % 5 : i % 5 + 1] + one[BEFORE:], 1, half))
    return [one for one, _, _ in contexts], np.array([label for _, label, _ in contexts], int), np.array([half for _, _, half in contexts], int)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[list[bytes], np.ndarray, np.ndarray]]]:
    """The findings of each shard, some at a time, as the network sees them."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            for at in range(start, end, CHUNK):
                part = batch.slice(at, min(CHUNK, end - at))
                yield int(shards[at]), shown(part.column("context").to_pylist(), part.column("secret").to_pylist())


def train_on_findings(findings: DataFrame, recall: float = 0.98, rounds: int = 4) -> SecretModel:
    """A network trained on all ``findings``, wherever they are."""
    counts = {row.secret: row.n for row in findings.groupBy("secret").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return train([], np.zeros(0))
    total = sum(counts.values())
    shards, passes, weights = 1 + total // SHARD, 1 + min(20, SHARD // total), _weights(counts[0], 3 * counts[1])
    dealt = findings.withColumn("shard", F.pmod("place", F.lit(shards))).repartition(shards, "shard").sortWithinPartitions("shard", "place", "context")
    dealt = saved(dealt, "secret-findings")
    parameters = untrained()
    for _ in range(rounds):
        parameters = _round(dealt, parameters, weights, passes)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (contexts, labels, halves) in _chunks(batches):
            yield pa.record_batch({"step": judged(parameters, contexts, halves).astype(np.int64), "label": labels})

    # one row for each score on the grid
    scores = dealt.mapInArrow(judge, "step long, label long").groupBy("step", "label").agg(F.count(F.lit(1)).alias("n")).orderBy("step", "label").toPandas()
    return whole_network(parameters, scores.step.to_numpy(), scores.label.to_numpy(), scores.n.to_numpy(), recall)


def _round(dealt: DataFrame, parameters: list[np.ndarray], weights: np.ndarray, passes: int) -> list[np.ndarray]:
    """Go through all findings once: every shard trains both halves from ``parameters``, and the results are averaged."""
    def trained(learners: list[Learner]) -> Iterator[pa.RecordBatch]:
        for half, one in enumerate(learners):
            size = len(one.parameters)
            yield pa.record_batch({"half": np.full(size, half), "i": np.arange(size), "total": one.parameters * one.seen, "n": np.full(size, one.seen)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, learners = None, []
        for shard, (contexts, labels, halves) in _chunks(batches):
            if shard != current:
                yield from trained(learners)
                current, learners = shard, [Learner(start) for start in parameters]
            teach(learners, contexts, labels, halves, weights, passes)
        yield from trained(learners)

    # one row for each parameter
    means = dealt.mapInArrow(run, "half long, i long, total double, n long").groupBy("half", "i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("half", "i").toPandas()
    # rounded, since the order of a sum shows in its last digits
    return [np.round(one.total.to_numpy() / one.n.to_numpy(), 9) if one.n.any() else start
            for start, one in zip(parameters, (means[means.half == half] for half in (0, 1)), strict=True)]


def spans(found: list[dict], model: SecretModel) -> list[dict]:
    """The rules' findings and the candidates that the network adds, by place and kind."""
    asked = [one["context"] for one in found if one["kind"] == LEARNED]
    added = iter(model.probabilities(asked) >= model.threshold) if asked else iter(())
    kept = [one for one in found if one["kind"] != LEARNED or next(added)]
    return sorted(kept, key=lambda one: (one["start"], KINDS.index(one["kind"])))


def _listed(found: list[dict]) -> str:
    return ",".join(f"{one['kind']}:{one['start']}:{one['end']}" for one in found)


def train_on_rules(docs: DataFrame, recall: float = 0.98) -> tuple[DataFrame, SecretModel]:
    """All candidates of ``docs``, saved, and a network trained on the rules' findings among them."""
    found = saved(find_candidates(docs), "secret-candidates")
    return found, train_on_findings(findings_by_rule(found), recall)


def report(found: DataFrame, model: SecretModel) -> DataFrame:
    """Per document: the number of findings of each rule, a digest of their places, and all places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [spans(one, model) for one in batch.column("found").to_pylist()]
            by_rule = [[x for x in one if x["kind"] != LEARNED] for one in rows]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                **{f"n_{kind}": pa.array([sum(x["kind"] == kind for x in one) for one in rows], pa.int64()) for kind in RULES},
                "base_sha256": [hashlib.sha256(_listed(one).encode()).hexdigest() for one in by_rule],
                "spans": pa.array([_listed(one) for one in rows], pa.string()),
            })

    return found.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, model: SecretModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret value in its texts replaced by ``mark``; all else stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            for i, text in enumerate(texts):
                at, parts = 0, []
                for one in spans(candidates(text or b""), model):
                    if one["end"] > at:
                        parts += [text[at : max(at, one["value"])], mark.encode() if one["value"] >= at else b""]
                        at = one["end"]
                if parts:
                    texts[i] = b"".join([*parts, text[at:]])
            column = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch.schema.field("text").type)
            yield batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), column)

    return docs.mapInArrow(run, docs.schema)

"""Personal data by patterns and a skip-chain conditional random field.

Patterns find well-formed emails, IP addresses, payment cards and phone numbers.
A document's matches and its other number-like mentions are the nodes of a
random field: neighbours in the text share a chain potential, repeated or
similar mentions anywhere in the document a skip potential.  Loopy message
passing then labels mentions that no pattern matches, such as a phone number
repeated without its country code.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import text_of

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A number that failed to match from its first digit fails from the others too.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MENTION = re.compile(r"[^\s@]*@[^\s@]*|[(+]?[0-9](?:[0-9 ().-]*[0-9])?")
# Mentions are alike if their last digits are.
LINKING_DIGITS = 7
ROUNDS = 10
TRAINING_DOCUMENTS = 1000

Span = tuple[int, int, int]


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(number: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = sum(int(c) for c in number[-1::-2])
    return (total + sum(sum(divmod(2 * int(c), 10)) for c in number[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns as (start, kind, end), sorted; kinds may overlap each other."""
    found: list[Span] = []
    used = 0
    for domain in DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > used and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            used = domain.end()
            found.append((start, 0, used))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(number := digits(m[0])) <= 19 and luhn(number):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def same_number(a: str, b: str) -> bool:
    """Whether one digit string is the end of the other, as with and without a country code or a leading zero."""
    a, b = a.lstrip("0"), b.lstrip("0")
    return a.endswith(b) or b.endswith(a)


def field(text: str, base: list[Span]) -> tuple[list[Span], np.ndarray, np.ndarray, np.ndarray]:
    """The random field of a document: nodes, their features, chain edges and skip edges.

    Nodes are the pattern matches (label = kind + 1) and the mentions between
    them (label 0).  Equal keys are linked from one occurrence to the next, so
    edges grow with the mentions.
    """
    nodes = [(start, kind + 1, end) for start, kind, end in base]
    at = 0
    for start, _, end in [*base, (len(text), 0, len(text))]:
        if start > at:
            nodes += [(m.start(), 0, m.end()) for m in MENTION.finditer(text, at, start)]
        at = max(at, end)
    nodes.sort()
    shape = np.zeros((len(nodes), 8))
    last: dict[str, tuple[int, str]] = {}
    skips = []
    for i, (start, _, end) in enumerate(nodes):
        own = text[start:end]
        number = digits(own)
        shape[i] = (1, "@" in own, own.count(".") == 3, own[0] == "+", "(" in own or "-" in own, len(number) < 7, 7 <= len(number) < 12, len(number) >= 12)
        key = own.lower() if "@" in own else number[-LINKING_DIGITS:] if len(number) >= LINKING_DIGITS else ""
        if key:
            if key in last and ("@" in own or same_number(last[key][1], number)):
                skips.append((last[key][0], i))
            last[key] = i, number
    order = np.arange(len(nodes))
    return nodes, shape, np.stack([order[:-1], order[1:]], axis=1), np.array(skips, np.int64).reshape(-1, 2)


def shared_labels(labels: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """Labels with those of pattern matches given to the mentions that repeat them."""
    shared = labels.copy()
    # Links run from one occurrence to the next: labels spread forwards along them, then backwards.
    for a, b in [*skip, *skip[::-1, ::-1]]:
        shared[b] = shared[b] or shared[a]
    return shared


def train(texts: list[str], seed: int = 3, steps: int = 300) -> np.ndarray:
    """Fit the potentials by pseudo-likelihood, with the pattern matches as labels.

    A mention that repeats a match in another spelling has the match's label.
    Each node is predicted from its own shape and its neighbours' labels.  Half
    of the linked nodes hide their shape, so the links are learned as well.
    Returns weights (shape features, chain labels, skip labels) x labels.
    """
    labels = len(KINDS) + 1
    rng = np.random.default_rng(seed)
    rows, wanted = [np.zeros((0, 8 + 2 * labels))], [np.zeros(0, np.int64)]
    for text in texts:
        nodes, shape, chain, skip = field(text, pattern_spans(text))
        y = shared_labels(np.array([n[1] for n in nodes], np.int64), skip)
        around = np.zeros((2, len(y), labels))
        for which, edges in enumerate((chain, skip)):
            np.add.at(around[which], (edges[:, 0], y[edges[:, 1]]), 1)
            np.add.at(around[which], (edges[:, 1], y[edges[:, 0]]), 1)
        linked = around[1].any(axis=1)
        hidden = linked & (rng.random(len(y)) < 0.5)
        shape[hidden, 1:] = 0
        rows.append(np.concatenate([shape, *around], axis=1))
        wanted.append(y)
    x, y = np.concatenate(rows), np.concatenate(wanted)
    weights = np.zeros((x.shape[1], labels))
    for _ in range(steps if len(y) else 0):
        chance = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights -= 1.0 * (x.T @ (chance - np.eye(labels)[y]) / len(y) + 1e-4 * weights)
    return weights


def pass_messages(unary: np.ndarray, edges: np.ndarray, potentials: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities (nodes x labels) by loopy belief propagation in log space."""
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    both = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    messages = np.zeros((len(source), unary.shape[1]))
    for step in range(rounds + 1):
        belief = unary.copy()
        np.add.at(belief, target, messages)
        if step < rounds:
            sent = (belief[source] - messages[back])[:, :, None] + both
            top = sent.max(axis=1, keepdims=True)
            sent = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            messages = sent - sent.max(axis=1, keepdims=True)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def added_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """Mentions outside all pattern matches that repeat one and that the field labels as personal data."""
    nodes, shape, chain, skip = field(text, base)
    y = np.array([n[1] for n in nodes], np.int64)
    if not len(skip) or not (y == 0).any() or not (y > 0).any():
        return []
    labels = weights.shape[1]
    chain_weights, skip_weights = weights[8 : 8 + labels], weights[8 + labels :]
    unary = shape @ weights[:8]
    unary[y > 0] = -50.0
    unary[y > 0, y[y > 0]] = 50.0
    potentials = np.concatenate(
        [np.repeat((w + w.T)[None] / 2, len(e), axis=0) for w, e in ((chain_weights, chain), (skip_weights, skip))]
    )
    chance = pass_messages(unary, np.concatenate([chain, skip]), potentials)
    kinds = chance.argmax(axis=1)
    repeats = (y == 0) & (shared_labels(y, skip) > 0)
    return [(nodes[i][0], int(kinds[i]) - 1, nodes[i][2]) for i in np.flatnonzero(repeats & (kinds > 0))]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Personal data in each text, by position.

    Returns one row per input row: the id, ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (pattern matches), ``base_sha256`` (hash of the pattern matches
    as ``kind:start:end``, joined by commas), ``spans`` (all spans, written the
    same way) and ``n_added``.  Positions count code points and ends are
    exclusive.  Null and empty texts have no spans.  The field's potentials are
    fitted on the first ``sample`` different texts with digits or an ``@`` by hash, so reruns agree.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    drawn = texts.where(F.col("text").rlike("[0-9@]")).withColumn("draw", F.xxhash64("text"))
    # Only hashes are ranked, so no more than the chosen texts reach the driver.
    last = drawn.select("draw").distinct().orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    chosen = drawn.where(F.col("draw") <= last).groupBy("draw").agg(F.min("text").alias("text")).orderBy("draw")
    weights = train([r.text for r in chosen.collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                base = pattern_spans(text)
                added = added_spans(text, base, weights) if base else []
                counts = [sum(s[1] == kind for s in base) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(sorted(base + added)), len(added)))
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = texts.mapInArrow(run, f"id {kind}, {counts}, base_sha256 string, spans string, n_added long")
    return found.withColumnRenamed("id", id_col)

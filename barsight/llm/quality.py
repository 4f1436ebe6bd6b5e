"""Document quality from supervised subword embeddings.

Every word and every character n-gram of a word is hashed to a learned vector;
a document is the average of these vectors and a softmax layer turns it into a
probability.  The model is trained with NumPy stochastic gradient descent on a
bounded sample of labelled documents.  Scoring is linear up to the softmax, so
each word's share is computed once and remembered.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsight.llm.common import for_worker, saved, text_of

REMEMBERED_WORDS = 600_000
# Stands for a word that repeats the one before it; no word of a text holds white space.
AGAIN = " again"


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the labelled documents that the model is fitted on."""

    sample: int = 1500
    buckets: int = 1 << 17
    width: int = 8
    shortest: int = 3
    longest: int = 4
    steps: int = 200
    batch: int = 32
    rate: float = 2.0
    seed: int = 5


def features(word: str, settings: Settings) -> np.ndarray:
    """Buckets of a word and of its character n-grams, with marked word ends."""
    if word == AGAIN:
        return np.array([zlib.crc32(b"again") % settings.buckets])
    marked = f"<{word}>".encode()
    n = len(marked)
    grams = [marked[i : i + k] for k in range(settings.shortest, settings.longest + 1) for i in range(n - k + 1)]
    return np.array([zlib.crc32(g) % settings.buckets for g in (b"=" + marked, *grams)])


def words_of(text: str) -> list[str]:
    """The words of a text; one that repeats its predecessor is replaced by a mark of repetition."""
    words = text.split()
    if any(map(eq, words, islice(words, 1, None))):
        return [words[0], *(AGAIN if a == b else b for a, b in pairwise(words))]
    return words


def _document(text: str, settings: Settings, known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of all its features."""
    counts = Counter(words_of(text))
    if not counts:
        return np.zeros(0, np.int64), np.zeros(0)
    for word in counts.keys() - known.keys():
        known[word] = features(word, settings)
    parts = [known[w] for w in counts]
    times = np.repeat(np.fromiter(counts.values(), np.float64, len(parts)), [len(p) for p in parts])
    ids, at = np.unique(np.concatenate(parts), return_inverse=True)
    shares = np.bincount(at, times)
    return ids, shares / shares.sum()


def train(texts: list[str], labels: list[int], settings: Settings) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax; return each bucket's log-odds and the bias.

    With one class or no rows the log-odds are 0 and the bias gives the share
    of label 1.
    """
    y = np.array(labels, np.int64)
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    if len(set(labels)) < 2:
        return np.zeros(settings.buckets), math.log(share / (1 - share))
    rng = np.random.default_rng(settings.seed)
    known: dict[str, np.ndarray] = {}
    docs = [_document(t, settings, known) for t in texts]
    vectors = rng.uniform(-1, 1, (settings.buckets, settings.width)) / settings.width
    output, bias = np.zeros((settings.width, 2)), np.zeros(2)
    order = np.zeros(0, np.int64)
    for step in range(settings.steps):
        if len(order) < settings.batch:
            order = np.concatenate([order, rng.permutation(len(y))])
        rows, order = order[: settings.batch], order[settings.batch :]
        rate = settings.rate * (1 - step / settings.steps)
        hidden = np.array([docs[r][1] @ vectors[docs[r][0]] for r in rows])
        scores = hidden @ output + bias
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - np.eye(2)[y[rows]]) / len(rows)
        back = error @ output.T
        output -= rate * hidden.T @ error
        bias -= rate * error.sum(axis=0)
        for r, gradient in zip(rows, back, strict=True):
            ids, shares = docs[r]
            # Vectors of rare features move as far as those of frequent ones.
            vectors[ids] -= rate * len(rows) * np.sqrt(shares)[:, None] * gradient
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    settings: Settings | None = None,
) -> tuple[np.ndarray, float, Settings]:
    """Train on up to ``settings.sample`` labelled rows that satisfy ``learn_from``.

    The sample is the rows with the lowest hashed ids, so reruns agree.
    """
    settings = settings or Settings()
    chosen = (
        labels.where(learn_from & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.col("id").cast("string")), "id", "label")
        .limit(settings.sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("body"))
    rows = texts.join(F.broadcast(saved(chosen, "training-labels")), "id").select("id", "body", "label").toArrow()
    order = np.argsort(np.array([f"{i} {b[:50]}" for i, b in zip(*(rows.column(c).to_pylist() for c in ("id", "body")), strict=True)], object), kind="stable")
    bodies, marks = rows.column("body").to_pylist(), rows.column("label").to_pylist()
    return *train([bodies[i] for i in order], [marks[i] for i in order], settings), settings


def score(docs: DataFrame, model: tuple[np.ndarray, float, Settings], text_col: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the probability of label 1, from the whole text alone.

    All columns of ``docs`` stay, except that ``name`` replaces one so called.
    A null or empty text scores as the model's bias does.
    """
    odds, bias, settings = model
    odds = odds.astype(np.float32)
    kept = docs.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Shares(dict):
            def __missing__(self, word: str) -> complex:
                found = odds[features(word, settings)]
                self[word] = value = complex(found.sum(dtype=np.float64), len(found))
                return value

        shares = for_worker(("word shares", zlib.crc32(odds)), Shares)
        for batch in batches:
            scores = []
            for text in batch.column(text_col):
                total = sum(map(shares.__getitem__, words_of(text.as_py() or "")), 0j)
                scores.append(total.real / max(1.0, total.imag) + bias)
                if len(shares) > REMEMBERED_WORDS:
                    shares.clear()
            chance = 1 / (1 + np.exp(-np.clip(np.array(scores, np.float64), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], schema=pa.schema([*batch.schema, pa.field(name, pa.float64())]))

    return kept.mapInArrow(run, schema)

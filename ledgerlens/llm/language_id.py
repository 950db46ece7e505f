"""Language identification: averaged embeddings of hashed subwords with a linear softmax.

A text's subwords are the byte sequences of two to four bytes of its lower-cased letters, spaces
marking word ends. Their embeddings, found by hash, are averaged over the whole text and go
through a linear layer. Both are trained together by stochastic gradient descent in numpy, on a
bounded sample of labelled texts that tasks have already turned into subword counts.

A fifth of the sample calibrates the model: a temperature makes scores honest probabilities, and
texts that score lower than all but ``rejected`` of the calibration texts are rejected.

Defined cases: a null text, or one without a letter, is ``und`` with score 0 and rejected; so is
every text if nothing was labelled; languages with few labelled texts train on all they have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.units import text_slices

BUCKET_BITS = 14
#: ASCII characters that aren't letters separate words.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
SIZES = (2, 3, 4)
UNDETERMINED = "und"


class Model(NamedTuple):
    languages: list[str]
    #: What each bucket adds to each language's logit: its embedding through the linear layer.
    weights: np.ndarray
    bias: np.ndarray
    #: Texts with a lower score are rejected.
    least_score: float


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all subwords, a size at a time."""
    line = np.frombuffer(text, np.uint8).astype(np.uint32)
    code = line
    for size in range(2, max(SIZES) + 1):
        if len(line) < size:
            return
        code = code[:-1] | line[size - 1:] << np.uint32(8 * (size - 1))
        yield ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _clean(text: str | None) -> bytes:
    """Lower-cased words between single spaces."""
    return b" " + b" ".join((text or "").lower().encode().translate(LETTERS).split()) + b" "


def _pieces(text: bytes, most: int = 1_000_000) -> Iterator[bytes]:
    for start in range(0, len(text), most):
        yield text[start:start + most]


def subword_counts(text: str | None) -> np.ndarray:
    """How often each bucket occurs in the whole text."""
    counts = np.zeros(1 << BUCKET_BITS)
    for piece in _pieces(_clean(text)):
        for buckets in subwords(piece):
            counts += np.bincount(buckets, minlength=len(counts))
    return counts


class Shares:
    """Sparse rows of subword shares, made dense a few at a time."""

    def __init__(self, buckets: list[bytes], shares: list[bytes]):
        self._buckets, self._shares = buckets, shares

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
        for line, i in zip(out, rows):
            line[np.frombuffer(self._buckets[i], "<u2")] = np.frombuffer(self._shares[i], "<f4")
        return out


def train(features: Shares, rows: np.ndarray, labels: np.ndarray, n_labels: int, dims: int = 16, epochs: int = 8, rate: float = 1.0,
          batch: int = 32, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of the softmax, from these rows; ``labels`` has one of every row."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, dims)).astype(np.float32)
    layer, bias = rng.normal(0, 0.3, (dims, n_labels)).astype(np.float32), np.zeros(n_labels, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.split(rng.permutation(rows), range(batch, len(rows), batch)):
            x = features[chosen]
            hidden = x @ embeddings
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            back = error @ layer.T
            layer -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            # Shares are small, so embeddings take steps as large as their inverse.
            embeddings -= step * 200 * (x.T @ back)
    return embeddings @ layer, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(labelled: DataFrame, per_language: int = 1_000, most: int = 8_000, rejected: float = 0.001, id_col: str = "doc_id",
        text_col: str = "text", lang_col: str = "lang") -> Model:
    """Train on about ``per_language`` texts of each language, chosen by a hash, or on fewer of each
    if all languages together would exceed ``most``."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()
    each = min(per_language, most / max(1, len(sizes)))
    shares = labelled.sparkSession.createDataFrame([(r["lang"], each / r["count"]) for r in sizes], "lang string, share double")
    # The text is hashed as well, as rows without an id would all be chosen together.
    chosen = rows.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("id", "text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            counts = [subword_counts(t) for t in part.column("text").to_pylist()]
            held = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").cast(pa.string()), "lang": part.column("lang"),
                "buckets": [h.astype("<u2").tobytes() for h in held],
                "shares": [(c[h] / c.sum()).astype("<f4").tobytes() for c, h in zip(counts, held)]})

    found = chosen.mapInArrow(count, "id string, lang string, buckets binary, shares binary").collect()
    sample = sorted(found, key=lambda r: (r.id or "", *r[1:]))  # the same order in every run, without an id too
    languages = sorted({r.lang for r in sample})
    if not languages:
        return Model([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    features = Shares([r.buckets for r in sample], [r.shares for r in sample])
    labels, places = np.searchsorted(languages, [r.lang for r in sample]), np.arange(len(sample))
    held = places[places % 5 == 0] if len(sample) >= 50 else places
    weights, bias = train(features, np.setdiff1d(places, held) if len(held) < len(places) else places, labels, len(languages))
    logits = np.vstack([features[x] @ weights + bias for x in np.split(held, range(256, len(held), 256))])
    truth = labels[held]
    scales = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_softmax(logits * s)[np.arange(len(truth)), truth] + 1e-9).mean() for s in scales]
    scale = scales[int(np.argmin(loss))]
    least = np.quantile(_softmax(logits * scale).max(axis=1), rejected, method="lower")
    return Model(languages, (weights * scale).astype(np.float32), bias * scale, float(least) * (1 - 1e-6))  # scores are rounded differently


def scores(texts: list[str | None], model: Model) -> np.ndarray:
    """Each text's probability of each language."""
    cleaned = [_clean(t) for t in texts]
    logits = np.tile(model.bias.astype(np.float64), (len(texts), 1))
    for i, text in enumerate(cleaned):
        total, n = np.zeros(len(model.bias)), 0
        for piece in _pieces(text):
            for buckets in subwords(piece):
                total += np.bincount(buckets, minlength=1 << BUCKET_BITS) @ model.weights if len(buckets) > 20_000 else \
                    model.weights[buckets].sum(axis=0)
                n += len(buckets)
        logits[i] += total / max(n, 1)
    return _softmax(logits)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, accepted) for every document's whole text."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for part in text_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            told = np.array([bool(m.languages) and _has_letter(t or "") for t in texts], bool)
            names, best = np.array([UNDETERMINED] * len(texts), object), np.zeros(len(texts))
            if told.any():
                p = scores([t for t, k in zip(texts, told) if k], m)
                names[told], best[told] = [m.languages[i] for i in p.argmax(axis=1)], p.max(axis=1)
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "lang_pred": pa.array(names, pa.string()), "score": best,
                                              "accepted": told & (best >= m.least_score)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col))

"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords, runs of three
and of four bytes within a word and its borders.  A linear softmax over that
average gives the language.  Both are trained together by stochastic gradient
descent.  As both steps are linear, prediction adds up one number per subword
and language from a table.  Scores are calibrated on texts held back from training.

The softmax must choose some language, also for a text in none of them.  So a
prediction is rejected by how familiar the text's subwords are: their average
log frequency in the training texts.  The limit is set where it best tells held
texts, seen with all languages, from the same texts seen without their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttone.llm.tables import pieces, run_sums
from posttone.llm.words import column_bytes

UNKNOWN = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 8
RATE = 0.5
# Rejecting a text in a learned language costs as much as accepting this many others.
LOSS = 20
# Weights are summed as whole numbers of this part, so sums don't depend on order.
_UNIT = 1e-5

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``table``: weights by bucket and language; ``sharpness`` multiplies the
    average before the softmax; texts less familiar than ``least`` by the log
    frequencies in ``familiar`` are rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    least: float = -np.inf


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, text by text, and how many each text has."""
    data, offsets = column_bytes(texts)
    count = len(texts)
    spaced = np.full(len(data) + count + 1, 32, np.uint8)
    edges = offsets + np.arange(count + 1)
    inner = np.ones(len(spaced), bool)
    inner[edges] = False
    spaced[inner] = _LETTERS[data]
    after = np.flatnonzero(spaced[:-1] == 0xC3) + 1  # accented Latin capitals
    capital = after[(spaced[after] >= 0x80) & (spaced[after] <= 0x9E) & (spaced[after] != 0x97)]
    spaced[capital] += 0x20
    letter = spaced != 32
    wide = spaced.astype(np.uint32)
    two = wide[:-1] << np.uint32(8) | wide[1:]
    three = two[:-1] << np.uint32(8) | wide[2:]
    four = two[:-2] << np.uint32(16) | two[2:]
    at3 = np.flatnonzero(letter[1:-1])
    at4 = np.flatnonzero(letter[1:-2] & letter[2:-1])
    owner3, owner4 = np.searchsorted(at3 + 1, edges), np.searchsorted(at4 + 1, edges)
    counts3, counts4 = np.diff(owner3), np.diff(owner4)
    codes = np.concatenate([three[at3] ^ np.uint32(0xA5000000), four[at4]])
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return buckets, np.stack([counts3, counts4])


def _by_text(buckets: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    threes, fours = np.split(buckets, [int(counts[0].sum())])
    return [
        np.concatenate(x)
        for x in zip(np.split(threes, np.cumsum(counts[0])[:-1]), np.split(fours, np.cumsum(counts[1])[:-1]))
    ]


def _counted(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    names, uses = np.unique(buckets, return_counts=True)
    return names.astype(np.uint32), uses.astype(np.float32)


def train(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """A model fitted to four fifths of the texts and calibrated on the rest."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    features = [_counted(x) for text in texts for x in _by_text(*subwords(pa.array([text], pa.large_string())))]
    usable = [i for i, (buckets, _) in enumerate(features) if len(buckets)]
    random = np.random.default_rng(seed)
    order = random.permutation(usable)
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(used):
            buckets, uses = features[i]
            part = uses / uses.sum()
            average = part @ embeddings[buckets]
            error = _softmax((average @ weights + bias)[None])[0]
            error[target[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(average, error)
            bias -= rate * error
            # Scaled up, as each subword is only a small part of the average.
            embeddings[buckets] -= rate * 20 * np.outer(part, back)
    uses = np.zeros((len(languages), 1 << BUCKET_BITS))
    for i in used:
        uses[target[i], features[i][0]] += features[i][1]
    table = np.round(embeddings @ weights / _UNIT).astype(np.int64)
    model = LanguageModel(languages, table, bias, _log_frequencies(uses.sum(axis=0)))
    held_texts = [texts[i] for i in held]
    model.least = _limit(model.familiar, uses, held_texts, target[held])
    return _calibrated(model, held_texts, target[held])


def _log_frequencies(uses: np.ndarray) -> np.ndarray:
    return np.round(np.log((uses + 0.5) / (uses.sum() + 0.5 * len(uses))) / _UNIT).astype(np.int64)


def familiarity(familiar: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Average log frequency of each text's subwords, plus twice its standard
    error, so that short texts aren't rejected by chance."""
    runs, total = counts.ravel(), np.maximum(counts.sum(axis=0), 1)
    own = familiar[buckets]
    mean = run_sums(own, runs).reshape(2, -1).sum(axis=0) * _UNIT / total
    # Squares in hundredths keep sums of whole numbers far from overflow.
    square = run_sums(np.round(own * (_UNIT * 10)).astype(np.int64) ** 2, runs).reshape(2, -1).sum(axis=0) / 100 / total
    return mean + 2 * np.sqrt(np.maximum(square - mean**2, 0) / total)


def _limit(familiar: np.ndarray, uses: np.ndarray, texts: list[str], target: np.ndarray) -> float:
    """The familiarity that best tells learned languages from others.

    Each language in turn plays one that wasn't learned.  With one language
    there is no other to compare with, and only texts less familiar than all
    held ones, by the width of their range, are rejected.
    """
    if not texts:
        return -np.inf
    found = [subwords(pa.array([text], pa.large_string())) for text in texts]
    own = np.array([familiarity(familiar, *x)[0] for x in found])
    if len(uses) == 1:
        return float(2 * own.min() - own.max())
    without = [_log_frequencies(uses.sum(axis=0) - part) for part in uses]
    others = np.array([familiarity(without[k], *x)[0] for k, x in zip(target, found)])
    values = np.unique(np.concatenate([own, others]))
    limits = np.concatenate([values[:1] - 1, (values[1:] + values[:-1]) / 2])
    lost = np.searchsorted(np.sort(own), limits)
    accepted = len(others) - np.searchsorted(np.sort(others), limits)
    return float(limits[np.argmin(LOSS * lost + accepted)])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def logits(model: LanguageModel, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row per text, a column per language, from what ``subwords`` gives."""
    total = np.maximum(counts.sum(axis=0), 1)
    out = np.empty((counts.shape[1], len(model.languages)))
    runs = counts.ravel()
    for k in range(len(model.languages)):
        sums = run_sums(np.ascontiguousarray(model.table[:, k])[buckets], runs).reshape(2, -1).sum(axis=0)
        out[:, k] = sums * _UNIT / total + model.bias[k]
    return out


def _calibrated(model: LanguageModel, texts: list[str], target: np.ndarray) -> LanguageModel:
    """Fits the sharpness to the held texts."""
    if not len(texts):
        return model
    found = np.concatenate([logits(model, *subwords(pa.array([text], pa.large_string()))) for text in texts])
    row = np.arange(len(target))
    options = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(found * x)[row, target] + 1e-12).mean() for x in options]
    model.sharpness = float(options[int(np.argmin(losses))])
    return model


def training_texts(labelled: DataFrame, most: int = 4000) -> tuple[list[str], list[str]]:
    """A sample of at most about ``most`` rows of ``text, lang``, evenly by language.

    Rows with a null text or language are left out, and repeated ones count
    once.  The rows are chosen by a hash of the text, so reruns take the same ones.
    """
    labelled = labelled.where("text is not null and lang is not null")
    distinct = labelled.select("lang", F.xxhash64("text")).distinct()
    counts = {r["lang"]: r["n"] for r in distinct.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    each = max(1, most // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_000)) / 1_000_000
    drawn = labelled.where(draw < F.element_at(share, F.col("lang"))).select("text", "lang").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "text"))
    rows = drawn.withColumn("place", place).where(F.col("place") <= 2 * each)
    rows = sorted((r["text"], r["lang"]) for r in rows.collect())
    return [r[0] for r in rows], [r[1] for r in rows]


def identify(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred, score, accepted`` added, from whole texts.

    A text that is null or has no letter is ``und`` with score 0, and not
    accepted; so is every text if there is no model.  Input columns of the new
    names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("_lettered", lettered).mapInArrow(
        lambda b: _identified(b, shared.value, text_column), schema + ", lang_pred string, score double, accepted boolean"
    )


def _identified(
    batches: Iterator[pa.RecordBatch], model: LanguageModel | None, text_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, text_column):
        known = batch.column("_lettered").to_numpy(zero_copy_only=False)
        if model is None:
            known = np.zeros(len(known), bool)
            accepted, scores, best = known, np.zeros(len(known)), np.zeros(len(known), int)
            names = np.array([UNKNOWN], object)
        else:
            own = subwords(batch.column(text_column))
            found = _softmax(logits(model, *own) * model.sharpness)
            scores, best = found.max(axis=1), found.argmax(axis=1)
            accepted = known & (familiarity(model.familiar, *own) >= model.least)
            names = np.array(model.languages, object)
        columns = {n: batch.column(n) for n in batch.schema.names if n != "_lettered"}
        columns |= {
            "lang_pred": pa.array(np.where(known, names[best], UNKNOWN), pa.string()),
            "score": pa.array(np.where(known, scores, 0.0)),
            "accepted": pa.array(accepted),
        }
        yield pa.RecordBatch.from_pydict(columns)

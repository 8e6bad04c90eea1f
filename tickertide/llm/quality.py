"""Quality classifier trained by co-training (Blum and Mitchell, 1998).

A document is good if its quality is and it is not toxic. Two classifiers see different sides of
it: one its text's characters and words, the other its metadata. Both start from the labelled
documents. In each round each labels, among all other documents, those it is sure of, and the other
learns from them: every document's part in the gradient and the curvature is summed where it lies, and
only the sums reach the driver. The scores are then calibrated on labelled documents that neither
was trained on, and combined into one probability for every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.tables import written
from tickertide.llm.words import hashed_words, letter_digit_bytes, non_space_bytes, text_slices

METADATA_BUCKETS = 64
TEXT_FEATURES = 128 + 5
TELLING_WORDS = 64
#: A classifier passes on what it is surer of than about nineteen to one (a margin of log 19).
SURE = 3.0
#: So many tasks add up the sums of all others.
SUMMING_TASKS = 8


def text_features(column: pa.Array, telling: np.ndarray) -> np.ndarray:
    """Of each whole text: the share of every ASCII character, and of repeated, next-to-equal and
    upper-case words among its words, their mean length and their number, and which of the
    ``telling`` words (ascending hashes) it has."""
    out = []
    upper = np.zeros(256, dtype=bool)
    upper[65:91] = True
    for _, data, offsets in text_slices(column):
        texts, sizes = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        plain = data < 128
        chars = np.bincount(owner[plain] * 128 + data[plain], minlength=texts * 128).reshape(texts, 128)
        words, bounds = hashed_words(data, offsets, non_space_bytes())
        counts = np.maximum(np.diff(bounds), 1)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])[: len(words) + 1]
        again = same[np.maximum(bounds[1:] - 1, 0)] - same[np.minimum(bounds[:-1], len(same) - 1)]
        capitals = np.bincount(owner, upper[data], minlength=texts)
        more = np.stack([distinct / counts, again / counts, capitals / counts, np.log1p(sizes / counts), np.log1p(counts)], axis=1)
        has = np.zeros((texts, len(telling)))
        if len(telling):
            words, bounds = hashed_words(data, offsets, letter_digit_bytes())
            at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
            hit = telling[at] == words
            has[np.repeat(np.arange(texts), np.diff(bounds))[hit], at[hit]] = 1
        out.append(np.hstack([np.sqrt(chars / sizes[:, None]), more, has]))
    return np.concatenate(out) if out else np.zeros((0, TEXT_FEATURES + len(telling)))


def telling_words(rows: DataFrame) -> np.ndarray:
    """Hashes of the words that best tell good from bad documents (text, good), by the chi-squared statistic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column("text")):
                words, bounds = hashed_words(data, offsets, letter_digit_bytes())
                found = [np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                kinds = np.repeat(good[first : first + len(found)], [len(f) for f in found])
                names, place = np.unique(np.concatenate(found), return_inverse=True)
                counts = [np.bincount(place[kinds == k], minlength=len(names)) for k in (True, False)]
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *map(pa.array, counts)], ["word", "n_good", "n_bad"])

    total = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    good, bad = (float(total.get(k, 0)) for k in (True, False))
    counts = rows.select("text", "good").mapInArrow(run, "word long, n_good long, n_bad long").groupBy("word")
    counts = counts.agg(F.sum("n_good").cast("double").alias("g"), F.sum("n_bad").cast("double").alias("b")).filter(f"g + b >= 5 AND g + b < {good + bad}")
    score = F.expr(f"pow(g * {bad}D - b * {good}D, 2) / ((g + b) * ({good + bad}D - g - b))")
    best = counts.orderBy(score.desc(), "word").limit(TELLING_WORDS).collect()
    return np.sort(np.array([r.word for r in best], dtype=np.int64).view(np.uint64))


def metadata_features(rows: list[dict]) -> np.ndarray:
    """One of ``METADATA_BUCKETS`` for every metadata value; numbers count by their order of magnitude."""
    out = np.zeros((len(rows), METADATA_BUCKETS))
    for k, row in enumerate(rows):
        for name, value in row.items():
            value = int(np.log2(abs(value) + 1)) if isinstance(value, int | float) and np.isfinite(value) else value
            out[k, zlib.crc32(f"{name}={value}".encode()) % METADATA_BUCKETS] = 1
    return out


@dataclass(frozen=True)
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, truth: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
        """Newton's method on the penalised likelihood; both classes weigh the same."""
        mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
        weight = np.where(truth, 0.5 / max(truth.mean(), 1e-9), 0.5 / max(1 - truth.mean(), 1e-9))
        w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (weight * (truth - p)) - ridge @ w
            w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
        return cls(mean, scale, w)

    def margin(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)

    def slopes(self, features: np.ndarray, truth: np.ndarray | bool, weight: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """The weighted likelihood's gradient on these rows, and a bound on its Hessian (Jaakkola and
        Jordan, 2000), with which a step can't go too far on rows that contradict the weights."""
        x = np.hstack([(features - self.mean) / self.scale, np.ones((len(features), 1))])
        m = np.clip(x @ self.weights, -30, 30)
        m = np.where(np.abs(m) < 1e-6, 1e-6, m)
        p = 1 / (1 + np.exp(-m))
        return x.T @ (weight * (truth - p)), (x * (weight * (p - 0.5) / m)[:, None]).T @ x

    def taught(self, features: np.ndarray, truth: np.ndarray, lessons: list[tuple], penalty: float = 1.0) -> Logistic:
        """One Newton step on the labelled rows and the ``lessons``: (documents, gradient, curvature) of
        those called good and of those called bad. Together these weigh no more than the labelled."""
        weight = np.where(truth, 0.5 / max(truth.mean(), 1e-9), 0.5 / max(1 - truth.mean(), 1e-9))
        slope, bend = self.slopes(features, truth, weight)
        total = sum(n for n, _, _ in lessons)
        for n, more_slope, more_bend in lessons:
            share = 0.5 * min(total, len(truth)) / max(n, 1)
            slope, bend = slope + share * more_slope, bend + share * more_bend
        step = np.linalg.solve(bend + penalty * np.eye(len(slope)), slope - penalty * self.weights)
        return Logistic(self.mean, self.scale, self.weights + step)


@dataclass(frozen=True)
class QualityModel:
    """Both views' classifiers, and the calibration that combines their margins."""

    views: tuple[Logistic, Logistic]
    calibration: Logistic
    telling: np.ndarray

    @classmethod
    def fit(
        cls, labelled: tuple[np.ndarray, np.ndarray], truth: np.ndarray, held: np.ndarray, pool: DataFrame, telling: np.ndarray, rounds: int = 5
    ) -> QualityModel:
        """Co-train on the labelled documents that are not ``held`` back, which calibrate, and on the
        ``pool`` of all others (text_view, metadata_view)."""
        own = ~held
        if len(truth) < 40 or len({*truth[held]}) < 2 or len({*truth[own]}) < 2:
            own = held = np.ones(len(truth), dtype=bool)
        models = [Logistic.fit(view[own], truth[own]) for view in labelled]
        for _ in range(rounds):
            lessons = _lessons(pool, models)
            models = [m.taught(view[own], truth[own], own_lessons) for m, view, own_lessons in zip(models, labelled, lessons)]
        margins = np.stack([m.margin(v[held]) for m, v in zip(models, labelled)], axis=1)
        return cls(tuple(models), Logistic.fit(margins, truth[held]), telling)

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality: by text, by metadata, and by both."""
        margins = [m.margin(v) for m, v in zip(self.views, views)]
        both = self.calibration.margin(np.stack(margins, axis=1)) if len(margins[0]) else margins[0]
        return tuple(1 / (1 + np.exp(-m)) for m in (*margins, both))


def _lessons(pool: DataFrame, models: list[Logistic]) -> list[list[tuple]]:
    """For each view, what the other view's sure labels of the pool teach: see ``Logistic.taught``."""
    sizes = [len(m.weights) for m in models for _ in (True, False)]
    total = sum(1 + n + n * n for n in sizes)

    def lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [[0, np.zeros(n), np.zeros((n, n))] for n in sizes]
        for batch in batches:
            views = [_matrix(batch.column(c)) for c in ("text_view", "metadata_view")]
            margins = [m.margin(v) for m, v in zip(models, views)]
            for k, own in enumerate(sums):
                learner, good = k // 2, k % 2 == 0
                sure = margins[1 - learner] > SURE if good else margins[1 - learner] < -SURE
                if sure.any():
                    slope, bend = models[learner].slopes(views[learner][sure], good)
                    own[0], own[1], own[2] = own[0] + int(sure.sum()), own[1] + slope, own[2] + bend
        flat = np.concatenate([np.concatenate([[n], slope, bend.ravel()]) for n, slope, bend in sums])
        yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(total)
        for batch in batches:
            for part in batch.column("sums"):
                flat += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["sums"])

    rows = pool.mapInArrow(lessons, "sums binary").repartition(SUMMING_TASKS).mapInArrow(add, "sums binary").collect()
    flat = np.sum([np.frombuffer(r.sums) for r in rows], axis=0)
    out, at = [], 0
    for n in sizes:
        out.append((flat[at], flat[at + 1 : at + 1 + n], flat[at + 1 + n : at + 1 + n + n * n].reshape(n, n)))
        at += 1 + n + n * n
    return [out[:2], out[2:]]


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of 32-bit numbers in binary form."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float32).reshape(len(column), -1).astype(np.float64)


def _views(rows: pa.Table | pa.RecordBatch, metadata: list[str], telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return text_features(rows.column("text"), telling), metadata_features(rows.select(metadata).to_pylist())


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: list[str], max_labelled: int = 6000) -> QualityModel | None:
    """Fit a model on the labelled documents, docs (doc_id, text, metadata) and labels (doc_id,
    quality, toxic), and on all others.

    At most ``max_labelled`` labels are used, chosen by a hash of the document's id; documents with
    other labels take part like those without. Of several labels of a document the worst counts.
    Without labels of both kinds there is nothing to learn, and no model.
    """
    good = F.expr("quality > 0 AND coalesce(toxic, 0) = 0")
    known = labels.groupBy("doc_id").agg(F.min(good).alias("good")).filter("good IS NOT NULL")
    # Join with the documents first: a label may lack its document.
    known = docs.select("doc_id").join(known, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = written(known, "labelled")
    held = F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(4)) == 3
    texts = docs.select("doc_id", "text", *metadata)
    rows = texts.join(F.broadcast(known), "doc_id").withColumn("held", held)
    telling = telling_words(rows.filter("NOT held"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [pa.array([v.astype(np.float32).tobytes() for v in view], pa.binary()) for view in _views(batch, metadata, telling)]
            own = [batch.column("doc_id").cast(pa.int64()), batch.column("good"), batch.column("held")]
            yield pa.RecordBatch.from_arrays([*own, *views], ["doc_id", "good", "held", "text_view", "metadata_view"])

    schema = "doc_id long, good boolean, held boolean, text_view binary, metadata_view binary"
    found = rows.mapInArrow(run, schema).toArrow().sort_by([("doc_id", "ascending")])
    truth, held_back = (np.array(found.column(c).to_pylist(), dtype=bool) for c in ("good", "held"))
    if truth.all() or not truth.any():
        return None
    others = texts.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti").withColumns({"good": F.lit(None).cast("boolean"), "held": F.lit(False)})
    pool = written(others.mapInArrow(run, schema).select("text_view", "metadata_view"), "views")
    views = tuple(_matrix(found.column(c)) for c in ("text_view", "metadata_view"))
    return QualityModel.fit(views, truth, held_back, pool, telling)


def score_quality(docs: DataFrame, model: QualityModel | None, metadata: list[str], least: float = 0.3) -> DataFrame:
    """All columns of the documents (text, metadata) with text_score, metadata_score, quality_score and accepted.

    The scores are probabilities of good quality from the whole text, the metadata, and both.
    ``accepted`` says whether the last is at least ``least``. A NULL text counts as empty; NULL
    metadata is a value like any other. Without a model all scores are 0.5 and everything is accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["text_score", "metadata_score", "quality_score", "accepted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value is None:
                scores = [np.full(len(batch), 0.5)] * 3
            else:
                scores = shared.value.scores(_views(batch, metadata, shared.value.telling))
            accepted = scores[2] >= least if shared.value is not None else np.ones(len(batch), dtype=bool)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (*scores, accepted))], [*batch.schema.names, *names])

    docs = docs.drop(*names)
    kinds = ["double", "double", "double", "boolean"]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{n} {k}" for n, k in zip(names, kinds)]
    return docs.mapInArrow(run, ", ".join(columns))

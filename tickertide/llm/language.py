"""Language identification with a linear-chain conditional random field over words.

A word's language is scored by its spelling (the word itself, its first and last bytes, and its byte
trigrams) and by the languages of its neighbours, through learned transition weights. The
forward-backward algorithm gives each word's probabilities, so a text that switches languages is
labelled word by word; the text's own label is the language with most of its words.

The field is fitted on a bounded number of labelled texts per language, from whose passages it
builds texts that switch. All texts are labelled whole, thousands of word chains at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickertide.llm.words import mix, span_hashes, text_slices, word_bounds

BUCKETS = 1 << 17
CHAIN = 64
UNKNOWN = "und"


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[97:123] = table[65:91] = table[128:] = True
    return table


_IN_WORD = _word_bytes()


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """(bucket of a feature, the word it belongs to) for all words; without words, one per word."""

    def bucket(values: np.ndarray, kind: int) -> np.ndarray:
        return (mix(values, kind) & np.uint64(BUCKETS - 1)).astype(np.int64)

    yield bucket(span_hashes(data, starts, ends), 1), None
    codes = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.uint64)
    first = last = np.zeros(len(starts), dtype=np.uint64)
    for k in range(3):
        there = ends - starts > k
        first = first | np.where(there, codes[starts + k], 0) << np.uint64(8 * k)
        last = last | np.where(there, codes[np.maximum(ends - 1 - k, 0)], 0) << np.uint64(8 * k)
        yield bucket(first, 2 + k), None
        yield bucket(last, 5 + k), None
    counts = np.maximum(ends - starts - 2, 0)
    owner = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    yield bucket(codes[at] | codes[at + 1] << np.uint64(8) | codes[at + 2] << np.uint64(16), 8), owner


def _emissions(weights: np.ndarray, features: list, words: int) -> np.ndarray:
    """Each word's score for each language."""
    out = np.zeros((words, weights.shape[1]), dtype=np.float32)
    for bucket, owner in features:
        if owner is None:
            out += weights.take(bucket, axis=0)
        elif len(owner):
            begin = np.flatnonzero(np.diff(owner, prepend=-1))
            out[owner[begin]] += np.add.reduceat(weights.take(bucket, axis=0), begin, axis=0)
    return out


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, links: np.ndarray, changes: np.ndarray | None = None
) -> np.ndarray:
    """Each word's language probabilities; adds the expected changes of language to ``changes``.

    ``scores`` is chains x places x languages; places from a chain's length on are ignored.
    """
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    link = np.exp(links).astype(own.dtype)
    out, behind = np.empty_like(own), np.ones_like(own[:, 0])
    out[:, 0] = own[:, 0]
    for t in range(1, own.shape[1]):
        out[:, t] = out[:, t - 1] @ link * own[:, t]
        out[:, t] /= out[:, t].sum(axis=1, keepdims=True)
    for t in range(own.shape[1] - 2, -1, -1):
        ahead, there = own[:, t + 1] * behind, t + 1 < lengths
        if changes is not None:
            both = out[:, t, :, None] * link * ahead[:, None, :]
            changes += (both / both.sum(axis=(1, 2), keepdims=True))[there].sum(axis=0)
        behind = np.where(there[:, None], ahead @ link.T, 1)
        behind /= behind.sum(axis=1, keepdims=True)
        out[:, t] *= behind
    return out / out.sum(axis=2, keepdims=True)


def _probabilities(scores: np.ndarray, texts: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Word probabilities of many texts, each cut into chains of ``CHAIN`` words."""
    counts = np.diff(texts)
    chains = -(-counts // CHAIN)
    first = np.cumsum(chains) - chains
    place = np.arange(texts[-1]) - np.repeat(texts[:-1], counts)
    chain, place = np.repeat(first, counts) + place // CHAIN, place % CHAIN
    table = np.zeros((int(chains.sum()), CHAIN, scores.shape[1]), dtype=np.float32)
    table[chain, place] = scores
    return forward_backward(table, np.bincount(chain, minlength=len(table)), links)[chain, place]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[str], epochs: int = 6, rate: float = 0.3, seed: int = 0) -> LanguageModel:
        """Maximum likelihood by stochastic gradient steps (Adagrad) over chains that switch language."""
        names = sorted(set(labels))
        weights, links = np.zeros((BUCKETS, len(names)), dtype=np.float32), np.zeros((len(names), len(names)))
        past, past_links = np.full_like(weights, 1e-3), np.full_like(links, 1e-3)
        order, random = np.array([names.index(x) for x in labels]), np.random.default_rng(seed)
        slices = [(row, d, *word_bounds(d, o, _IN_WORD)) for row, d, o in text_slices(pc.utf8_lower(texts), 1 << 18)]
        for _ in range(epochs if len(names) > 1 else 0):
            for k in random.permutation(len(slices)):
                row, data, starts, ends, bounds = slices[k]
                truth = np.repeat(order[row : row + len(bounds) - 1], np.diff(bounds))
                # Passages of some words each, in random order, make chains with changes of language.
                passage = np.cumsum(random.random(len(truth)) < 1 / 16)
                shuffled = np.argsort(random.permutation(len(truth) + 1)[passage], kind="stable")
                shuffled = shuffled[: len(shuffled) // CHAIN * CHAIN]
                if not len(shuffled):
                    shuffled = np.arange(len(truth))
                if not len(shuffled):
                    continue
                starts, ends, truth = starts[shuffled], ends[shuffled], truth[shuffled]
                features = [*_word_features(data, starts, ends)]
                places = min(CHAIN, len(truth))
                shape = (len(truth) // places, places, len(names))
                scores = _emissions(weights, features, len(truth)).reshape(shape)
                pairs = np.zeros_like(links)
                found = forward_backward(scores, np.full(shape[0], places), links, pairs)
                miss = -found.reshape(-1, len(names)).astype(np.float32)
                miss[np.arange(len(truth)), truth] += 1
                for bucket, owner in features:
                    step = np.zeros_like(weights)
                    for c in range(len(names)):
                        step[:, c] = np.bincount(bucket, miss[:, c] if owner is None else miss[owner, c], BUCKETS)
                    step /= len(truth)
                    past += step * step * 1e4
                    weights += rate * step * 1e2 / np.sqrt(past)
                true = truth.reshape(shape[:2])
                step = (np.bincount((true[:, :-1] * len(names) + true[:, 1:]).reshape(-1), minlength=links.size).reshape(links.shape) - pairs) / len(truth)
                past_links += step * step
                links += rate * step / np.sqrt(past_links)
        return cls(names, weights, links)

    def label(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language, and the mean probability of its words for that language."""
        best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_slices(pc.utf8_lower(texts)):
            starts, ends, bounds = word_bounds(data, offsets, _IN_WORD)
            if not len(starts):
                continue
            scores = _emissions(self.weights, [*_word_features(data, starts, ends)], len(starts))
            total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(_probabilities(scores, bounds, self.links), axis=0, dtype=np.float64)])
            share = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
            rows = slice(row, row + len(share))
            best[rows], score[rows] = share.argmax(axis=1), share.max(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, np.clip(score, 0, 1), 0.0)


def learn_languages(labelled: DataFrame, texts_per_language: int = 250) -> LanguageModel:
    """Fit a model on the labelled texts (doc_id, text, lang).

    Of each language at most ``texts_per_language`` whole texts are used, chosen by a hash of their
    id; rows without text or lang are left out.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang").withColumn("place", place)
    rows = rows.filter(F.col("place") <= texts_per_language).select("doc_id", "lang")
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(rows), ["doc_id", "lang"]).orderBy("doc_id", "text").toArrow()
    return LanguageModel.fit(sample.column("text").combine_chunks(), sample.column("lang").to_pylist())


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each document's (doc_id, text) language by the words of its whole text, in ``lang_pred`` and ``score``.

    A text that is NULL or has no letter gets ``und`` and score 0, and so does every text if the
    model knows no language. One row comes out for each row that goes in; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = shared.value.label(batch.column(1)) if shared.value.languages else ([UNKNOWN] * len(batch), np.zeros(len(batch)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")

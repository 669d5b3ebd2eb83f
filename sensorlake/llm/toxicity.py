"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents are labelled. A sentence gets a score from its words, and in training the document's is
the noisy-or of its sentences': one toxic sentence is enough. Training on document labels so finds out
which sentences, and which words, carry the label. The chance that a document is toxic without any
telling word counts once for each document, in training and in scoring, so a text does not turn toxic with
its length alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .text import ALNUM, Words, slices

# Whole words and their first bytes, which catch inflected forms.
PREFIXES = (None, 4, 5)
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class SentenceModel:
    """Hashes of telling features in order, their weights, and the bias of every document."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences:
    """Words of a column of texts, numbered by sentence; ``doc`` has the text of each sentence."""

    def __init__(self, texts: pa.Array):
        self.words = w = Words(texts, ALNUM)
        doc = np.repeat(np.arange(len(w.counts)), w.counts)
        mark = np.concatenate(([0], np.cumsum(_ENDS[w.data])))[w.start] + doc
        first = np.concatenate(([True], mark[1:] != mark[:-1]))[:len(mark)]
        self.of_word = np.cumsum(first) - 1
        self.first = np.flatnonzero(first)
        self.doc = doc[self.first]

    def hashes(self):
        return (self.words.hashes(k) for k in PREFIXES)

    def hits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair of a sentence and a feature that it has, once."""
        likely = np.zeros(1 << 16, bool)
        likely[features & np.uint64(0xFFFF)] = True
        found = []
        for h in self.hashes():
            at = np.flatnonzero(likely[h & np.uint64(0xFFFF)])
            place = np.minimum(np.searchsorted(features, h[at]), max(len(features) - 1, 0))
            same = features[place] == h[at] if len(features) else np.zeros(len(at), bool)
            found.append(self.of_word[at[same]] * (len(features) + 1) + place[same])
        return np.divmod(np.unique(np.concatenate(found)), len(features) + 1)

    def text(self, sentence: int) -> str:
        last = self.first[sentence + 1] if sentence + 1 < len(self.first) else len(self.of_word)
        return self.words.data[self.words.start[self.first[sentence]]:self.words.end[last - 1]].tobytes().decode(errors="replace")


def _softplus(x):
    return np.logaddexp(0, x)


# What a sentence must add to count at all. Without it, the slightly suspicious words of a very long clean text add up.
LEAST = 0.05


def _gain(weight, bias):
    """What a sentence with features of ``weight`` in all adds to its document's total."""
    return np.maximum(_softplus(bias + weight) - np.maximum(_softplus(bias), LEAST), 0)


def evidence(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Weights that features deserve by the number of toxic and clean documents that have them.

    The log of the ratio of both shares, each taken one standard deviation to the cautious side, so
    rare features get little. A word has several features, which share its weight.
    """
    low, high = np.maximum(toxic - np.sqrt(toxic), 0) + 0.1, clean + np.sqrt(clean + 1)
    return np.maximum(np.log(low / all_toxic * all_clean / high), 0) / 1.5


def fit_noisy_or(doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray, toxic: np.ndarray, prior: np.ndarray,
                 steps: int = 400, rate: float = 0.1, penalty: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that make the noisy-or of sentence scores fit the document labels.

    ``sentence`` and ``feature`` pair up numbered sentences with features; ``doc`` has the document of
    each sentence. Weights start from ``prior`` and are drawn to it: in documents with several toxic
    words each of them would otherwise get a part only, too little for a text that has just one.
    """
    features = len(prior)
    x = np.append(prior, -5.0)
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weight = np.bincount(sentence, x[feature], len(doc))
        # The chance that no sentence is toxic is exp(-total).
        gain = _gain(weight, x[-1])
        total = np.bincount(doc, gain, len(toxic)) + _softplus(x[-1])
        slope = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0) / len(toxic)
        chance, base = 1 / (1 + np.exp(-x[-1] - weight)), 1 / (1 + np.exp(-x[-1]))
        pull = slope[doc] * (gain > 0)
        grad = np.append(np.bincount(feature, (pull * chance)[sentence], features) + penalty * (x[:-1] - prior),
                         (pull * (chance - base * (_softplus(x[-1]) > LEAST))).sum() + slope.sum() * base)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
        x = x - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return x[:-1], float(x[-1])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_features: int = 1024,
          id_col: str = "doc_id", text_col: str = "text") -> SentenceModel:
    """Fit the model on ``labels`` (doc_id, toxic 0 or 1) of ``docs``.

    At most ``max_documents`` labelled documents are used, chosen by a hash of their id. Rows with a
    null id, label or text don't count. Without labels of both kinds, the model scores all texts 0.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("id"), "toxic")
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_documents))
    # ``max_documents`` rows at most, so the texts stay where they are.
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                own = Sentences(part["text"])
                doc = own.doc[own.of_word]
                toxic = part["toxic"].to_numpy().astype(bool)
                tables = []
                for h in own.hashes():
                    order = np.lexsort((doc, h))
                    h, d = h[order], doc[order]
                    new = np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1])))[:len(h)]
                    tables.append((h[new], toxic[d[new]]))
                h, t = (np.concatenate(x) for x in zip(*tables))
                values, index = np.unique(h, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.bincount(index, t, len(values)).astype(np.int64)),
                                                  pa.array(np.bincount(index, ~t, len(values)).astype(np.int64))], ["feature", "toxic", "clean"])

    both = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(both) < 2:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    share = [F.sum("toxic") / both[1], F.sum("clean") / both[0]]
    telling = (known.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature")
               .agg(share[0].alias("t"), share[1].alias("c"), F.sum("toxic").alias("n"), F.sum("clean").alias("m")).where("n >= 3 and t > 3 * c")
               .orderBy(F.desc(F.expr("(t - c) * (t - c) / (t + c)")), "feature").limit(max_features).collect())
    features = np.array([r["feature"] for r in telling], np.int64).view(np.uint64)
    order = np.argsort(features)
    features = features[order]
    prior = evidence(*(np.array([r[c] for r in telling], float)[order] for c in "nm"), both[1], both[0])

    def compact(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                own = Sentences(part["text"])
                sentence, feature = own.hits(features)
                in_doc = own.doc[sentence]
                cut = np.searchsorted(in_doc, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"].cast(pa.int32()),
                     *(pa.ListArray.from_arrays(cut.astype(np.int32), pa.array(x.astype(np.int32))) for x in (sentence, feature))],
                    ["toxic", "sentence", "feature"])

    rows = known.mapInArrow(compact, "toxic int, sentence array<int>, feature array<int>").toArrow()
    counts = np.diff(rows["sentence"].combine_chunks().offsets.to_numpy()) if rows.num_rows else np.zeros(0, int)
    doc = np.repeat(np.arange(rows.num_rows), counts)
    sentence = rows["sentence"].combine_chunks().flatten().to_numpy()
    feature = rows["feature"].combine_chunks().flatten().to_numpy()
    pairs, number = np.unique(np.stack((doc, sentence)), axis=1, return_inverse=True)
    weights, bias = fit_noisy_or(pairs[0], number.ravel(), feature, rows["toxic"].to_numpy() == 1, prior)
    return SentenceModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``sentences``, those that alone reach ``threshold``, of every row.

    Two mildly toxic sentences count for more than one. Null and empty texts, which have no sentence, score
    what a text without any telling word does.
    """
    def work(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                own = Sentences(part["text"])
                sentence, feature = own.hits(model.features)
                weight = np.bincount(sentence, model.weights[feature], len(own.doc)) if len(own.doc) else np.zeros(0)
                chance = -np.expm1(-_softplus(model.bias + weight))
                # As in training: the noisy-or of all sentences, with the bias once for each text.
                score = -np.expm1(-np.bincount(own.doc, _gain(weight, model.bias), part.num_rows) - _softplus(model.bias))
                worst = np.flatnonzero(chance >= threshold)
                found = [[] for _ in range(part.num_rows)]
                for s in worst:
                    found[own.doc[s]].append(own.text(s))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(score), pa.array(found, pa.list_(pa.string()))],
                                                 ["id", "score", "sentences"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(work, f"id {kind}, score double, sentences array<string>").withColumnRenamed("id", id_col)


def held_out(id_col: str | Column, folds: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its id as text leaves 2 when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more. Rows that share an id go together, rows without one stay."""
    model = train(docs, labels, id_col=id_col, text_col=text_col)
    toxic = score_toxicity(docs, model, threshold, id_col, text_col).where(F.col("score") >= threshold).select(F.col(id_col).alias("__toxic")).distinct()
    return docs.join(toxic, docs[id_col] == toxic["__toxic"], "left_anti")

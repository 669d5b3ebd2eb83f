"""Document quality as perplexity under an n-gram model of trusted text.

A bigram model with modified Kneser-Ney smoothing is trained on texts known to be good: a word seen
after its context has the share that its discounted count leaves it, any other backs off to the share
of contexts in which it was seen at all. Counts are kept in partitions by word, where the word pairs of
all documents meet them, so neither the model nor the texts need to fit one machine. The documents come
in a few rounds, so that only the pairs of one round are on disk at a time. Documents less
predictable than nearly all trusted text of their language are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..config import brief_shuffles, run_folder, written
from .backoff_lm import (
    CODES, CONTEXT_BITS, PART, PART_DDL, blocks, common_words, cut, encode, pair_row, places, read, row, send_backoffs, send_pairs, tidy, unpack, weigh,
)
from .text import mix, pair_hash

# How much log10 perplexity varies between texts of any length, beside the variance of single words.
UNIT_VARIANCE = 0.01
# How far good texts lie above the median of their language, in units, where too few are known to tell.
USUAL_SPREAD = 3.3
# Large tables are scored in so many rounds. Each reads the counts anew, which are small against the word pairs of all documents.
ROUNDS = 4


def modified_discounts(number: dict[int, int]) -> list[float]:
    """What counts of 1, 2 and 3 or more give up, from the number of n-grams with counts 1 to 4.

    Where small data leave one of them undefined or out of range, it is half a count.
    """
    n = [number.get(r, 0) for r in range(5)]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
    found = [r - (r + 1) * share * n[r + 1] / n[r] if n[r] else 0 for r in (1, 2, 3)]
    return [d if 0 < d < r else 0.5 for r, d in enumerate(found, 1)]


@dataclass
class Smoothing:
    """What all partitions need to know of the model: discounts of the counts of pairs and of the numbers of contexts
    of words, different pairs, the chance of an unknown word, and count and contexts of frequent words."""

    pairs: list[float]
    words: list[float]
    total: int
    unknown: float
    frequent: dict[int, tuple[int, int]]

    def alone(self, contexts: np.ndarray) -> np.ndarray:
        """The chance of words on their own, by the number of contexts they were seen in."""
        return (contexts - taken(contexts, self.words)) / max(self.total, 1) + self.unknown


def taken(count: np.ndarray, discounts: list[float]) -> np.ndarray:
    """What each count gives up."""
    return np.array([0.0, *discounts])[np.minimum(count, 3)]


def _frequent_words(docs: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """All words that make up more than a quarter of a partition's share of the tokens, and few others; and the words
    that are common enough for a code."""
    def count(batches):
        for _, token, *_ in blocks(batches):
            word, n = np.unique(token, return_counts=True)
            # The first is true in blocks that hold at least half of a frequent word's tokens.
            often = (n * 8 * parts > len(token)) | (n * 2 * CODES > len(token))
            yield pa.RecordBatch.from_arrays([pa.array([*word[often].view(np.int64).tolist(), None], pa.int64()),
                                              pa.array([*n[often].tolist(), len(token)], pa.int64())], ["word", "n"])

    found = written(docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "quality")
    total = found.where("word is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = found.where(F.col("word").isNotNull() & (F.col("n") * 8 * parts > total)).collect()
    return np.array([r["word"] for r in frequent], np.int64).view(np.uint64), common_words(found)


def _trained(word: np.ndarray, context: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different words and pairs of a partition: the words, the word of each row, the pair of each row and a row of each
    pair, with the training counts of words and pairs and the number of contexts of each word."""
    words, of_word = np.unique(word, return_inverse=True)
    _, at, of_pair = np.unique(pair_hash(word, context), return_index=True, return_inverse=True)
    n, c = (np.bincount(x, trained, size).astype(np.int64) for x, size in ((of_word, len(words)), (of_pair, len(at))))
    return words, of_word, of_pair, at, n, c, np.bincount(of_word[at[c > 0]], minlength=len(words))


def _merge(common: np.ndarray):
    """The training counts of one partition as a single row, each pair once."""
    def work(table: pa.Table) -> pa.Table:
        word, context, _, trained = unpack(table.to_pylist(), common)
        order = np.lexsort((context, word))
        word, context = word[order], context[order]
        new = np.concatenate(([True], word[1:] != word[:-1]))
        first = np.flatnonzero(new | np.concatenate(([True], context[1:] != context[:-1])))
        start, near = np.flatnonzero(new[first]), context[first]
        words = word[first][start]
        short, short_near = encode(words, common), encode(near, common & CONTEXT_BITS)
        counts = np.add.reduceat(trained[order], first)
        return pa.Table.from_pylist([pair_row(
            table["part"][0].as_py(), -1, short, np.diff(np.append(start, len(first))), short_near,
            np.concatenate((words[short == 0], near[short_near == 0])), np.zeros_like(counts), counts, np.zeros(0, np.uint16))], PART)

    return tidy(work)


def _count_counts(frequent: np.ndarray, common: np.ndarray):
    """How many pairs have each count, and words each number of contexts, up to 5. Frequent words, which are in
    several partitions, come with their own figures."""
    def work(batches):
        for r in (r for batch in batches for r in batch.to_pylist()):
            words, _, _, _, n, c, k = _trained(*(x for i, x in enumerate(unpack([r], common)) if i != 2))
            often = np.isin(words, frequent)
            rows = [("pairs", r, x, 0) for r, x in enumerate(np.bincount(np.minimum(c, 5), minlength=6).tolist()) if r]
            rows += [("words", r, x, 0) for r, x in enumerate(np.bincount(np.minimum(k[~often], 5), minlength=6).tolist()) if r]
            rows += zip(["frequent"] * int(often.sum()), words[often].view(np.int64).tolist(), n[often].tolist(), k[often].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.string(), *[pa.int64()] * 3))], ["kind", "key", "n", "k"])

    return work


def smoothing(counts: DataFrame, frequent: np.ndarray, common: np.ndarray) -> Smoothing:
    """Fit the discounts on the training counts of all partitions."""
    rows = (counts.mapInArrow(_count_counts(frequent, common), "kind string, key long, n long, k long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).collect())
    of = {kind: {r["key"]: r["n"] for r in rows if r["kind"] == kind} for kind in ("pairs", "words")}
    known = {r["key"] % (1 << 64): (r["n"], r["k"]) for r in rows if r["kind"] == "frequent"}
    for _, k in known.values():
        of["words"][min(k, 5)] = of["words"].get(min(k, 5), 0) + 1
    low, total, kinds = modified_discounts(of["words"]), sum(of["pairs"].values()), sum(of["words"].values())
    freed = sum(low[min(k, 3) - 1] * n for k, n in of["words"].items())
    return Smoothing(modified_discounts(of["pairs"]), low, total, freed / total / (kinds + 1) if total else 1.0, known)


def _known(rows: list[dict], model: Smoothing, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Context and frequency of each pair of each row, then as ``_trained``, with frequent words by all their partitions."""
    word, context, times, trained = unpack(rows, common)
    words, of_word, of_pair, at, n, c, k = _trained(word, context, trained)
    for i in np.flatnonzero(np.isin(words, np.array(list(model.frequent), np.uint64))):
        n[i], k[i] = model.frequent[int(words[i])]
    return context, times, of_word, of_pair, at, n, c, k


def _send_contexts(parts: int, model: Smoothing, common: np.ndarray):
    """What the counts of each context gave up, and the chance of its partners on their own, to the context's partition."""
    def work(batches):
        for r in (r for batch in batches for r in batch.to_pylist()):
            context, _, of_word, _, at, _, c, k = _known([r], model, common)
            contexts, index = np.unique(context[at], return_inverse=True)
            freed, partners = (np.bincount(index, x).astype(np.float32) for x in (taken(c, model.pairs), model.alone(k)[of_word[at]]))
            target = (mix(contexts) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            for p, own in ((p, order[s]) for p, s in cut(target[order])):
                yield pa.RecordBatch.from_pylist([row("contexts", p, -1, contexts[own], freed[own], partners[own])], PART)

    return work


def _merge_contexts(table: pa.Table) -> pa.Table:
    """The contexts of one partition as a single row, each once."""
    rows = table.to_pylist()
    contexts, index = np.unique(np.concatenate([read(r["a"], np.uint64) for r in rows]), return_inverse=True)
    sums = (np.bincount(index, np.concatenate([read(r[x], np.float32) for r in rows])).astype(np.float32) for x in "bc")
    return pa.Table.from_pylist([row("contexts", rows[0]["part"], -1, contexts, *sums)], PART)


def _look_up(parts: int, fewer: int, model: Smoothing, common: np.ndarray):
    """Scores of the tokens of one partition. Those that back off go on to one of ``fewer`` partitions by context."""
    def work(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [r for r in rows if r["kind"] == "docs"]
        rows = [r for r in rows if r["kind"] == "pairs"]
        if all(r["block"] < 0 for r in rows):  # counts that no document asks for
            return pa.Table.from_pylist(out, PART)
        context, times, of_word, of_pair, _, n, c, k = _known(rows, model, common)
        alone, seen = model.alone(k), c[of_pair]
        # A text's words are also its contexts, so each is divided by its own count instead of that of the word before.
        value = np.log10(np.where(seen > 0, seen - taken(seen, model.pairs), alone[of_word])) - np.log10(np.maximum(n, 1))[of_word]
        shift, place, doc = places(rows, times)
        sums = np.bincount(doc, value[place])
        touched = np.unique(doc)
        ends = np.searchsorted(touched, shift)
        out += [row("sums", r["block"] % parts, r["block"], np.diff(touched[i:j] - s, prepend=0).astype(np.uint16), sums[touched[i:j]].astype(np.float32))
                for r, s, i, j in zip(rows, shift, ends, ends[1:]) if i < j]
        back = np.flatnonzero(seen[place] == 0)
        out += send_backoffs(fewer, rows, shift, context[place[back]], doc[back], common)
        return pa.Table.from_pylist(out, PART)

    return tidy(work)


def _add_up(table: pa.Table) -> pa.Table:
    """Perplexities of the documents of one block."""
    rows = table.to_pylist()
    head = next(r for r in rows if r["kind"] == "docs")
    total, counts = np.zeros(len(head["docs"])), read(head["b"], np.uint32)
    for r in rows:
        if r["kind"] == "weights":
            own = read(r["a"], float)
            total[:len(own)] += own
        elif r["kind"] == "sums":
            total[np.cumsum(read(r["a"], np.uint16), dtype=np.int64)] += read(r["b"], np.float32)
    return pa.table([pa.array([d["id"] for d in head["docs"]], pa.int64()), pa.array([d["lang"] for d in head["docs"]], pa.string()),
                     pa.array(counts.astype(np.int64)), pa.array(10 ** (-total / counts)), pa.array(read(head["a"], bool))],
                    ["doc_id", "lang", "n_tokens", "perplexity", "learned"])


def perplexities(docs: DataFrame, bytes_per_part: int = 6 << 20) -> DataFrame:
    """doc_id, lang, n_tokens (words and the end), perplexity and ``learned`` of every row of ``docs`` (doc_id, lang, text,
    learn) under a model of all texts with ``learn``; empty texts are an end alone. Each task holds about
    ``bytes_per_part`` of text at some 25 times its size."""
    spark = docs.sparkSession
    slim = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.col("lang").cast("string").alias("lang")).alias("doc"),
                       F.col("text").cast("string").alias("text"), "learn")
    length = F.octet_length("text")
    size, learned = (x or 0 for x in slim.agg(F.sum(length), F.sum(F.when(F.col("learn"), length))).first())
    rounds = min(ROUNDS, size // (4 * bytes_per_part) + 1)
    parts = (learned + size // rounds) // bytes_per_part + 1
    # Tokens that back off are far fewer, so they meet in fewer partitions, each of which adds a weight to most documents.
    fewer = parts // 4 + 1
    root = run_folder(spark, "perplexities")
    with brief_shuffles(spark):
        frequent, common = _frequent_words(slim, parts)
        pairs = slim.where("learn").mapInArrow(send_pairs(parts, frequent, common, place=False), PART_DDL).where("kind = 'pairs'")
        counts = written(pairs.groupBy("part").applyInArrow(_merge(common), PART_DDL), "quality")
        model = smoothing(counts, frequent, common)
        contexts = written(counts.mapInArrow(_send_contexts(fewer, model, common), PART_DDL)
                           .groupBy("part").applyInArrow(tidy(_merge_contexts), PART_DDL), "quality")
        turn = F.pmod(F.xxhash64("doc", "text"), F.lit(rounds))
        for number in range(rounds):
            (slim.where(turn == number).mapInArrow(send_pairs(parts, frequent, common, count=False), PART_DDL).unionByName(counts)
             .groupBy("part").applyInArrow(_look_up(parts, fewer, model, common), PART_DDL).unionByName(contexts)
             .groupBy("part").applyInArrow(weigh(common, lambda freed: read(freed, np.float32)), PART_DDL)
             .groupBy("block").applyInArrow(_add_up, "doc_id long, lang string, n_tokens long, perplexity double, learned boolean")
             .write.parquet(f"{root}/{number}"))
    return spark.read.parquet(*(f"{root}/{number}" for number in range(rounds)))


def _limits(texts: DataFrame, quantile: float, margin: float, prior: int) -> DataFrame:
    """lang, centre, blur and farthest of each language of ``texts``; null stands for texts of any language.

    The centre is the median of log perplexity, however few the texts, as languages differ far more than
    the texts of one; ``blur`` is the variance that few texts leave in it. The spread of few texts says
    little, so it counts by their number against ``prior`` texts with the spread of all, and that
    likewise against the usual one.
    """
    texts = texts.select(F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias("lang"), F.log10("perplexity").alias("log"),
                         (1 / F.col("n_tokens") + UNIT_VARIANCE).alias("variance"))
    centres = written(texts.groupBy("lang").agg(F.percentile_approx("log", 0.5, 10_000).alias("centre"), F.count("*").alias("n"),
                                                (F.avg("variance") / F.count("*")).alias("blur")), "quality")
    far = (texts.join(F.broadcast(centres.withColumnRenamed("lang", "of")), F.col("lang").eqNullSafe(F.col("of")))
           .select("lang", ((F.col("log") - F.col("centre")) / F.sqrt("variance")).alias("distance")))
    spread = F.percentile_approx("distance", quantile, 10_000)
    named, number = far.where("lang is not null").agg(spread, F.count("*")).first()
    pooled = ((named or 0.0) * number + USUAL_SPREAD * prior) / (number + prior)
    own = far.groupBy("lang").agg(spread.alias("own")).withColumnRenamed("lang", "of")
    return written(centres.join(own, F.col("lang").eqNullSafe(F.col("of")))
                   .select("lang", "centre", "blur", ((F.col("own") * F.col("n") + pooled * prior) / (F.col("n") + prior) * margin).alias("farthest")),
                   "quality")


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, margin: float = 1.25, prior: int = 100) -> DataFrame:
    """doc_id, lang, n_tokens, perplexity, limit and ``kept`` of every row of ``docs`` (doc_id, lang, text).

    Trusted texts are those with quality 1 in ``labels`` (doc_id, quality). All of them count: two in three, by a
    hash of their id, teach the model, each as a whole. The others, which must be new to it, at least one of
    each language, set the limit: the distance of log perplexity from their median, in units that shrink
    as texts get longer, may be ``margin`` times its ``quantile``. So a few
    odd words reject no short text, and long ones are held to what long texts show. The fewer those
    texts are against ``prior``, the more their spread follows that of all languages. Documents that
    name no language take the limit of all trusted texts. Those of a language without any trusted text
    are kept, with a null limit, as nothing shows what good text looks like there. Trusted texts that
    are too few to both train the model and set limits raise a ValueError.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    order = F.xxhash64(F.lit("train"), "doc_id")
    third = F.pmod(order, F.lit(3))
    known = written(docs.select("doc_id", "lang").where(F.octet_length("text") > 0).join(trusted, "doc_id"), "quality")
    first = known.groupBy("lang").agg(F.min_by("doc_id", F.struct(third, order)).alias("doc_id")).select("doc_id")
    chosen = written(known.where(third > 0).join(first, "doc_id", "left_anti").select("doc_id").distinct(), "quality")
    if chosen.isEmpty() and not known.isEmpty():
        raise ValueError("too few trusted texts to train on: some language needs two at least")
    # Only ids are copied to all tasks, some bytes for each text, so that the texts themselves need not be moved.
    marked = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.withColumn("learn", F.lit(True))), "doc_id", "left")
    scores = perplexities(marked.withColumn("learn", F.coalesce("learn", F.lit(False))))
    limits = _limits(scores.where("not learned").join(trusted, "doc_id", "left_semi"), quantile, margin, prior)
    unit = F.sqrt(1 / F.col("n_tokens") + UNIT_VARIANCE + F.col("blur"))
    limit = F.pow(F.lit(10.0), F.col("centre") + F.col("farthest") * unit)
    return (scores.join(F.broadcast(limits.withColumnRenamed("lang", "of")), F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "lang", "n_tokens", "perplexity", limit.alias("limit"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects. Rows that share an id go together, rows without one stay."""
    rejected = judge_quality(docs, labels).where("not kept").select(F.col("doc_id").alias("__rejected")).distinct()
    return docs.join(F.broadcast(rejected), docs["doc_id"] == rejected["__rejected"], "left_anti")  # ids go to the texts, not texts to the ids

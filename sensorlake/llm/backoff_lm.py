"""Text scores under a Katz backoff model that is trained on the same corpus.

The model is a bigram model with Good-Turing discounts and exactly normalised backoff weights. A
token seen after its context has its discounted share of the context's count. Any other falls back
to its discounted share of all tokens, times a weight that makes the chances after each context add
up to one. All words never seen in training count as a single unknown word.

Neither the counts nor the texts fit one machine, so both meet in tables partitioned by word:

1. Words are counted. That gives the discounts and chances of single tokens.
2. Blocks of documents send their bigrams to the partition of the second word, each pair once, with
   the places where it occurs. There the counts of all blocks are added up and looked up. Frequent
   words are split over all partitions by pair.
3. What depends on the context alone goes to the partition of the context, and tokens that back off
   with it.
4. The parts of each document's score are added up, block by block.

Arrays travel as compressed binary columns, in which common words are two-byte codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ..config import run_folder
from .text import BORDER, mix, pair_hash, release_memory, slices, token_pairs

# Counts up to this are discounted after Good and Turing; larger ones give up a tenth of one count,
# so that every context leaves something for tokens not seen after it.
CUTOFF, LARGE = 5, 0.1
BLOCK_TOKENS, BLOCK_DOCS, SLICE_DOCS = 1_000_000, 50_000, 10_000
# Kinds of tokens by how often their pair was seen, up to beyond CUTOFF, and by whether the word is known.
GROUPS = (CUTOFF + 2) * 2
CONTEXT_BITS = np.uint64((1 << 48) - 1)
# Words that travel as a code of two bytes; code 0 stands for all others.
CODES = (1 << 16) - 1


def katz_discounts(number: dict[int, int]) -> np.ndarray:
    """Share that a count r up to CUTOFF keeps, at index r; ``number`` has how many n-grams have each count.

    Where small data leave a share undefined or not between 0 and 1, half a count is taken off.
    """
    n = np.array([0, *(number.get(r, 0) for r in range(1, CUTOFF + 2))], float)
    kept = np.ones(CUTOFF + 1)
    common = (CUTOFF + 1) * n[CUTOFF + 1] / n[1] if n[1] else 1.0
    for r in range(1, CUTOFF + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def discounted(count: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Counts after discounting."""
    return np.where(count > CUTOFF, count - LARGE, count * kept[np.minimum(count, CUTOFF)])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """Contexts, tokens, tokens of each text, ids with languages and training flags of blocks of texts."""
    held, tokens, docs = [], 0, 0
    for batch in batches:
        # Documents of a block are numbered in 16 bits.
        for part in (few for at in range(0, batch.num_rows, SLICE_DOCS) for few in slices(batch.slice(at, SLICE_DOCS), "text")):
            held.append((*token_pairs(part["text"]), part["doc"], part["learn"].to_numpy(zero_copy_only=False)))
            tokens, docs = tokens + len(held[-1][0]), docs + part.num_rows
            if tokens > BLOCK_TOKENS or docs > BLOCK_DOCS:
                yield tuple(pa.concat_arrays(x) if i == 3 else np.concatenate(x) for i, x in enumerate(zip(*held)))
                held, tokens, docs = [], 0, 0
                release_memory()
    if held:
        yield tuple(pa.concat_arrays(x) if i == 3 else np.concatenate(x) for i, x in enumerate(zip(*held)))
    del held
    release_memory()


def _count_words(batches):
    for _, token, counts, _, learn in blocks(batches):
        word, n = np.unique(token[np.repeat(learn, counts)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


PART = pa.schema([("kind", pa.string()), ("part", pa.int64()), ("block", pa.int64()), ("docs", pa.list_(pa.struct([("id", pa.int64()), ("lang", pa.string())]))),
                   *((c, pa.binary()) for c in "abcdef")])
PART_DDL = "kind string, part long, block long, docs array<struct<id: long, lang: string>>, " + ", ".join(f"{c} binary" for c in "abcdef")


def pack(values: np.ndarray) -> bytes:
    """An array, compressed more closely than Spark does it: the first bytes of all values stand together, and so on."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def read(data: bytes, kind: type) -> np.ndarray:
    """The array of type ``kind`` that ``pack`` was given."""
    planes = np.frombuffer(pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def row(kind: str, part: int, block: int, *arrays: np.ndarray, docs=None) -> dict:
    return {"kind": kind, "part": part, "block": block, "docs": docs} | {c: pack(a) for c, a in zip("abcdef", arrays)}


def common_words(counts: DataFrame) -> np.ndarray:
    """The words of ``counts`` (word, n) that have a code, those with the shortest codes first."""
    found = counts.where("word is not null").orderBy(F.desc("n")).limit(CODES - 1).collect()
    return np.array([int(BORDER), *(r["word"] % (1 << 64) for r in found)], np.uint64)


def encode(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The code of each word, 0 for those that are not common."""
    order = np.argsort(common)
    at = order[np.minimum(np.searchsorted(common, words, sorter=order), len(common) - 1)]
    return np.where(common[at] == words, at + 1, 0).astype(np.uint16)


def decode(code: np.ndarray, others: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Words by their codes; ``others`` are those with code 0, in order."""
    words = common[code.astype(np.int64) - 1]
    words[code == 0] = others
    return words


def cut(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array with its range."""
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[:len(keys)]
    return ((int(keys[i]), slice(i, j)) for i, j in zip(start, [*start[1:], len(keys)]))


def tidy(work):
    def run(table: pa.Table) -> pa.Table:
        out = work(table)
        release_memory()
        return out

    return run


def pair_row(part: int, block: int, words: np.ndarray, number: np.ndarray, near: np.ndarray, others: np.ndarray, times: np.ndarray,
             trained: np.ndarray, docs: np.ndarray) -> dict:
    """Pairs by word: codes of words, the number of pairs of each, codes of contexts, the words and contexts without a code, how often
    each pair occurs in ``docs`` and in training, and the document of each place."""
    return row("pairs", part, block, words, number.astype(np.uint32), near, others, np.concatenate((times, trained)).astype(np.uint32), docs)


def send_pairs(parts: int, frequent: np.ndarray, common: np.ndarray, count: bool = True, place: bool = True):
    """Step 2, first half: every pair of a block once, to its partition. Without ``count`` none counts as training, without
    ``place`` the places are left out."""
    def work(batches):
        task = TaskContext.get().partitionId()
        for number, (context, token, counts, docs, learn) in enumerate(blocks(batches)):
            block = task << 32 | number
            yield pa.RecordBatch.from_pylist([row("docs", block % parts, block, learn, counts.astype(np.uint32), docs=docs.to_pylist())], PART)
            words, code = np.unique(token, return_inverse=True)
            short = encode(words, common)
            # Each text ends with the mark that the next one starts after.
            before = np.concatenate(([np.searchsorted(words, context[0])], code[:-1]))
            part = (mix(words) % np.uint64(parts)).astype(np.int64)[code]
            often = np.isin(words, frequent)[code]
            part[often] = (pair_hash(context[often], token[often]) % np.uint64(parts)).astype(np.int64)
            key = (part * len(words) + code) * len(words) + before
            order = np.argsort(key, kind="stable")
            doc = np.repeat(np.arange(len(counts), dtype=np.uint16), counts)[order]
            first = np.flatnonzero(np.concatenate(([True], np.diff(key[order]) != 0)))
            times = np.diff(np.append(first, len(order)))
            trained = np.add.reduceat(learn[doc].astype(np.int64), first) if count else np.zeros_like(times)
            pair = order[first]
            for p, own in cut(part[pair]):
                word = code[pair[own]]
                start = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
                first_of, near = word[start], before[pair[own]]
                others = np.concatenate((words[first_of[short[first_of] == 0]], words[near[short[near] == 0]] & CONTEXT_BITS))
                end = first[own.stop] if own.stop < len(first) else len(order)
                yield pa.RecordBatch.from_pylist([pair_row(
                    p, block, short[first_of], np.diff(np.append(start, len(word))), short[near], others,
                    times[own] * place, trained[own], doc[first[own.start]:end if place else first[own.start]])], PART)

    return work


def unpack(rows: list[dict], common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word and context of each pair of each row, and how often it occurs there, in all texts and in those of training."""
    found = []
    for r in rows:
        word, near, others = read(r["a"], np.uint16), read(r["c"], np.uint16), read(r["d"], np.uint64)
        own = np.count_nonzero(word == 0)
        found.append((np.repeat(decode(word, others[:own], common), read(r["b"], np.uint32)), decode(near, others[own:], common) & CONTEXT_BITS,
                      *read(r["e"], np.uint32).reshape(2, -1).astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def places(rows: list[dict], times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the documents of each row begin among all documents here, and the pair and document of each place."""
    docs = [read(r["f"], np.uint16) for r in rows]
    shift = np.cumsum([0, *(int(d.max(initial=0)) + 1 for d in docs)])
    return shift, np.repeat(np.arange(len(times)), times), np.concatenate([d.astype(np.int64) + s for d, s in zip(docs, shift)])


def send_backoffs(parts: int, rows: list[dict], shift: np.ndarray, near: np.ndarray, doc: np.ndarray, common: np.ndarray) -> list[dict]:
    """Tokens that back off, to the partition of their context ``near``, with their block and document."""
    of_block = np.searchsorted(shift, doc, "right") - 1
    target = (mix(near) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    blocks = np.array([r["block"] for r in rows], np.int64)
    short = encode(near, common & CONTEXT_BITS)
    out = []
    for p, own in ((p, order[x]) for p, x in cut(target[order])):
        used, block = np.unique(of_block[own], return_inverse=True)
        out.append(row("backoffs", p, -1, short[own], near[own[short[own] == 0]], (doc[own] - shift[of_block[own]]).astype(np.uint16),
                       block.astype(np.uint32), blocks[used]))
    return out


def _look_up(parts: int, frequent: dict[int, int], common: np.ndarray, total: int, kinds: int, kept: np.ndarray, unknown: float):
    """Step 2, second half: scores of the tokens of one partition, and what their contexts need to know."""
    def work(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [r for r in rows if r["kind"] == "docs"]
        rows = [r for r in rows if r["kind"] == "pairs"]
        if not rows:
            return pa.Table.from_pylist(out, PART)
        word, context, times, trained = unpack(rows, common)
        words, of_word = np.unique(word, return_inverse=True)
        c_word = np.bincount(of_word, trained, len(words)).astype(np.int64)
        for i in np.flatnonzero(np.isin(words, np.array(list(frequent), np.uint64))):
            c_word[i] = frequent[int(words[i])]
        chance = np.where(c_word > 0, discounted(c_word, kept) / total, unknown)
        _, at, of_pair = np.unique(pair_hash(word, context), return_index=True, return_inverse=True)
        c_pair = np.bincount(of_pair, trained, len(at)).astype(np.int64)

        # Places of each pair of each block, and the document of each place among all documents here.
        shift, place, doc = places(rows, times)
        c, seen = c_word[of_word], c_pair[of_pair]
        value = np.where(seen > CUTOFF, np.log10(np.maximum(seen, 1) - LARGE), 0.0)
        value += np.where(seen == 0, np.log10(chance[of_word]), 0.0) - np.log10(np.maximum(c, 1))
        base = np.log10((c + 1) / (total + kinds + 1))
        # Tokens of one document with the same small count, known or not, are sent as one; documents without any are not sent.
        group = np.minimum(seen, CUTOFF + 1) * 2 + (c > 0)
        key, at_key = np.unique(doc * GROUPS + group[place], return_inverse=True)
        sums = [np.bincount(at_key, x[place], len(key)).astype(np.float32) for x in (value, base)]  # of a few tokens each
        number = np.bincount(at_key, minlength=len(key)).astype(np.uint32)
        ends = np.searchsorted(key, shift * GROUPS)
        # Documents are sent as steps from one to the next, which are small and so take little room once compressed.
        out += [row("sums", -1, r["block"], np.diff(key[i:j] // GROUPS - s, prepend=0).astype(np.uint16), (key[i:j] % GROUPS).astype(np.uint8), number[i:j],
                     *(x[i:j] for x in sums)) for r, s, i, j in zip(rows, shift, ends, ends[1:])]

        # Of each context: how many pairs have each count, and the chance of its partners on their own.
        pairs = at[c_pair > 0]
        near, c_pair = context[pairs], c_pair[c_pair > 0]
        contexts, index = np.unique(near, return_inverse=True)
        numbers = np.bincount(index * (CUTOFF + 2) + np.minimum(c_pair, CUTOFF + 1), minlength=len(contexts) * (CUTOFF + 2)).reshape(-1, CUTOFF + 2)
        partners = np.bincount(index, chance[of_word[pairs]], len(contexts))
        target = (mix(contexts) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        out += [row("contexts", p, -1, contexts[own], numbers[own].astype(np.uint32), partners[own].astype(np.float32))
                for p, own in ((p, order[s]) for p, s in cut(target[order]))]
        out.append(row("numbers", -1, -1, np.bincount(np.minimum(c_pair, CUTOFF + 2), minlength=CUTOFF + 3).astype(np.int64)))

        back = np.flatnonzero(seen[place] == 0)
        out += send_backoffs(parts, rows, shift, context[place[back]], doc[back], common)
        return pa.Table.from_pylist(out, PART)

    return tidy(work)


def weigh(common: np.ndarray, freed_by: Callable[[bytes], np.ndarray]):
    """Step 3: add the weights of contexts to the documents that back off from them. ``freed_by`` gives what the
    counts of each context of a row gave up. Rows of other kinds are passed on."""
    def work(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        known = [r for r in rows if r["kind"] == "contexts"]
        events = [r for r in rows if r["kind"] == "backoffs"]
        out = [r for r in rows if r["kind"] not in ("contexts", "backoffs")]
        if not known or not events:
            return pa.Table.from_pylist(out, PART)
        contexts, index = np.unique(np.concatenate([read(r["a"], np.uint64) for r in known]), return_inverse=True)
        freed = np.concatenate([freed_by(r["b"]) for r in known])
        partners = np.bincount(index, np.concatenate([read(r["c"], np.float32) for r in known]))
        # The weight times the context's count, which step 2 has divided by already.
        weight = np.log10(np.bincount(index, freed)) - np.log10(1 - partners)
        near = np.concatenate([decode(read(r["a"], np.uint16), read(r["b"], np.uint64), common & CONTEXT_BITS) for r in events])
        doc = np.concatenate([read(r["c"], np.uint16) for r in events])
        block = np.concatenate([read(r["e"], np.int64)[read(r["d"], np.uint32)] for r in events])
        at = np.minimum(np.searchsorted(contexts, near), len(contexts) - 1)
        value = np.where(contexts[at] == near, weight[at], 0.0)
        order = np.argsort(block, kind="stable")
        out += [row("weights", -1, b, np.bincount(doc[order[own]], value[order[own]])) for b, own in cut(block[order])]
        return pa.Table.from_pylist(out, PART)

    return tidy(work)


def _add_up(kept: np.ndarray):
    """Step 4: the rows of one block."""
    names = ["id", "n_tokens", "n_known", "base_score", "score"]

    def work(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        ids = [d["id"] for r in rows if r["kind"] == "docs" for d in r["docs"]]
        sums, counts = np.zeros((2, len(ids))), np.zeros(len(ids) * GROUPS, np.int64)
        for r in rows:
            if r["kind"] == "weights":
                own = read(r["a"], float)
                sums[0, :len(own)] += own
            elif r["kind"] == "sums":
                step, group, *values = (read(r[c], kind) for c, kind in zip("abde", (np.uint16, np.uint8, np.float32, np.float32)))
                doc = np.cumsum(step, dtype=np.int64)
                counts[doc * GROUPS + group] += read(r["c"], np.uint32)  # each pair of both occurs once in a row
                for total, value in zip(sums, values):
                    total += np.bincount(doc, value, len(ids))
        counts = counts.reshape(-1, CUTOFF + 2, 2)
        known, counts = counts[:, :, 1].sum(axis=1), counts.sum(axis=2).T
        r = np.arange(1, CUTOFF + 1)
        score = sums[0] + np.log10(r * kept[1:]) @ counts[1:CUTOFF + 1]
        return pa.table([pa.array(ids, pa.int64()), *map(pa.array, (counts.sum(axis=0), known, sums[1], score))], names)

    return work


def score_texts(docs: DataFrame, held_out: Column, tokens_per_part: int = 1_000_000, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scores of all rows of ``docs`` by a model of those for which ``held_out`` is false.

    Returns ``id_col``, n_tokens (words and one end), n_known (seen in training), train_tokens,
    base_score (add-one unigram log10 probability) and score (the model's log10 probability). Null
    and empty texts are an end alone. Raise ``tokens_per_part`` with the executors' memory for very
    large corpora: each task holds that many tokens at about 150 bytes.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "backoff")
    slim = docs.select(F.struct(F.col(id_col).cast("long").alias("id"), F.lit(None).cast("string").alias("lang")).alias("doc"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(~held_out, F.lit(True)).alias("learn"))
    slim.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    large = F.least("n", F.lit(CUTOFF + 2)).alias("r")
    number = {r["r"]: r["count"] for r in words.groupBy(large).count().collect()}
    kept = katz_discounts(number)
    freed = sum((1 - kept[r]) * r * number.get(r, 0) for r in range(1, CUTOFF + 1)) + LARGE * (kinds - sum(number.get(r, 0) for r in range(1, CUTOFF + 1)))
    unknown = freed / total if total else 1.0
    parts = max(1, -(-total // tokens_per_part))
    # Four for each partition at most.
    frequent = {r["word"] % (1 << 64): r["n"] for r in words.where(F.col("n") * 4 * parts > total).collect()}
    common = common_words(words)

    (slim.mapInArrow(send_pairs(parts, np.array(list(frequent), np.uint64), common), PART_DDL).groupBy("part")
     .applyInArrow(_look_up(parts, frequent, common, max(total, 1), kinds, kept, unknown), PART_DDL).write.parquet(f"{root}/parts"))
    partial = spark.read.parquet(f"{root}/parts")
    numbers = np.zeros(CUTOFF + 3, np.int64)
    for r in partial.where("kind = 'numbers'").select("a").toLocalIterator():
        numbers += read(r["a"], np.int64)
    kept_pairs = katz_discounts(dict(enumerate(numbers)))
    off = np.append(np.arange(CUTOFF + 1) * (1 - kept_pairs), LARGE)
    freed_by = lambda counts: read(counts, np.uint32).reshape(-1, CUTOFF + 2) @ off
    weights = partial.where("kind in ('contexts', 'backoffs')").groupBy("part").applyInArrow(weigh(common, freed_by), PART_DDL)
    return (partial.where("kind in ('docs', 'sums')").unionByName(weights).groupBy("block")
            .applyInArrow(_add_up(kept_pairs), "id long, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))

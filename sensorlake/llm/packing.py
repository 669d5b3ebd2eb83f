"""Packing tokenised documents into as few fixed-length sequences as possible.

Pieces are spread over partitions, each packed by best-fit decreasing. Lower bounds from
dual-feasible functions certify a partition whose number of sequences cannot be beaten. Sequences
with gaps of partitions that are not certified, and the emptiest sequence of every other, give
their pieces back; these are dealt anew over fewer partitions and packed again.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from ..config import run_folder
from .text import slices

TOKENIZER = "word_bpe_49k.json"
# Words whose ids a worker keeps (about 200 bytes each); beyond that it starts afresh.
KNOWN_WORDS = 1_000_000


# Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = dict(zip((b for b in range(256) if b not in _SHOWN), range(256, 512)))


class WordTokenizer:
    """Ids of texts as bytes (little-endian unsigned 32-bit) by a tokenizer that drops white space.

    Such a tokenizer treats the parts between white space on their own, so each is encoded once
    and looked up from then on. Plain words, with or without punctuation behind them, go straight
    to the merge rules, which takes a third of the time; ``plain`` is set only if that gives the
    tokenizer's own ids for a few words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.plain = False
        words = ["Seven", "words,", "\u00e9t\u00e9", "Stra\u00dfe!!", "unheard-of", "a1b2", "\u0645\u0631\u062d\u0628\u0627"]
        expected = [self._encode(w) for w in words]
        self.plain = True
        self.plain = expected == [self._encode(w) for w in words]

    def _encode(self, word: str) -> bytes:
        if self.plain:
            core = word.rstrip(".,;:!?%$&*#|")
            shown = core.lower()
            plain = core.isalpha()
            if plain and not core.isascii():
                plain = shown.isalpha() and "\u03a3" not in core and unicodedata.is_normalized("NFC", core)
                shown = shown.encode().decode("latin-1").translate(_BYTE_CHARS)
            if plain:
                ids = [t.id for t in self.tokenizer.model.tokenize(shown)]
                own = struct.pack(f"<{len(ids)}I", *ids)
                if len(core) == len(word):
                    return own
                tail = word[len(core):]
                if tail not in self.known:
                    self.known[tail] = self._encode(tail)
                return own + self.known[tail]
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        for text in texts:
            parts = text.replace("\n", " ").split(" ")
            for word in set(parts).difference(known):
                known[word] = self._encode(word)
            yield b"".join(map(known.__getitem__, parts))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``length`` ids: doc_id, piece, start, length, ids_crc32.

    Each document is its ids followed by ``end_id``; only longer ones are cut. The tokenizer file
    is sent to the executors. Null texts count as empty and give one piece with the end id.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def work(batches):
        if name not in _tokenizers:
            _tokenizers[name] = WordTokenizer(SparkFiles.get(name))
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                ids = _tokenizers[name].ids([t or "" for t in part["text"].to_pylist()])
                for doc, own in zip(part["id"].to_pylist(), ids):
                    own += end
                    rows += [(doc, k, k * length, len(cut) // 4, zlib.crc32(cut)) for k, cut in
                             enumerate(own[i:i + 4 * length] for i in range(0, len(own), 4 * length))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Sequences that ``sizes`` need at least, by dual-feasible functions.

    For each t up to half the capacity, sizes above capacity - t count as full, those below t as
    nothing, and the others as they are. No packing can beat the sum over the capacity.
    """
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=capacity + 1)
    number, volume = np.concatenate(([0], np.cumsum(count))), np.concatenate(([0], np.cumsum(count * np.arange(capacity + 1))))
    t = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - t + 1]
    rest = volume[capacity - t + 1] - volume[t]
    return int((full + -(-rest // capacity)).max())


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each size, and the filled length of each bin."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set if a bin has g places left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            own = free[gap].pop()
            if not free[gap]:
                gaps ^= 1 << gap
        else:
            gap, own = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = own, filled[own]
        filled[own] += size
        free[gap - size].append(own)
        gaps |= 1 << (gap - size)
    return bins, offsets, np.array(filled, np.int64)


def _packer(capacity: int, step: int, last: bool):
    """Packs one partition and marks the pieces that shall be dealt and packed again."""
    def work(key, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy()
        own, offset, filled = best_fit_decreasing(sizes, capacity)
        again = np.zeros(len(filled), bool)
        if not last and len(filled) == lower_bound(sizes, capacity):
            again[filled.argmin()] = True
        elif not last:
            again = filled < capacity
        # Rounds, partitions and sequences have bits of their own; negative, unlike ids of full pieces.
        first = -(step << 56 | int(key[0]) << 24) - 1
        return rows.drop(columns="__part").assign(sequence_id=first - own, offset=offset, again=again[own])

    return work


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_partition: int = 50_000, rounds: int = 6) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; lengths in a sequence add up to ``capacity`` at most.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``). One task holds about
    ``pieces_per_partition`` of them, whatever the input. Pieces of full length are sequences by
    themselves. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    root = run_folder(spark, "packing")
    pieces.write.parquet(f"{root}/pieces")
    pieces = spark.read.parquet(f"{root}/pieces")
    columns = pieces.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    done = [pieces.where(F.col("length") == capacity).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left, step = pieces.where(F.col("length") < capacity), 0
    while True:
        step += 1
        number = left.count()
        if not number:
            break
        parts = -(-number // pieces_per_partition)
        last = step == rounds or parts == 1

        packed = (left.withColumn("__part", F.pmod(F.xxhash64(F.lit(step), "doc_id", "piece"), F.lit(parts)))
                  .groupBy("__part").applyInPandas(_packer(capacity, step, last),
                                                   f"{schema}, sequence_id long, offset long, again boolean"))
        packed.write.parquet(f"{root}/{step}")
        packed = spark.read.parquet(f"{root}/{step}")
        done.append(packed.where("not again").drop("again"))
        if last:
            break
        left = packed.where("again").select(columns)
    out = done[0]
    for some in done[1:]:
        out = out.unionByName(some)
    return out


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document tokenised, cut and packed: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(tokenized_pieces(docs, path, capacity), capacity)

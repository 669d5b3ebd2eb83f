"""Token counts of texts under a byte-level byte-pair vocabulary, without making the tokens.

A text is cut into words by the vocabulary's pattern. The symbols of a word, one for each byte at first,
form a linked list, and a heap holds its adjacent pairs that the vocabulary can merge. The pair of lowest
rank is merged again and again; what is left over is the count: initial symbols minus merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from .text import release_memory, slices

TOKENIZER = "byte_bpe_50k.json"
# Where byte-level vocabularies split a text into words. White space leaves its last character to the word behind it.
# White space is Unicode's, which unlike Python's leaves out the separators U+001C to U+001F.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A word always ends where white space follows something else.
_BORDER = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
# Characters of a text that are split into words at a time, and counts that a worker remembers.
STRETCH = 1 << 19
KNOWN_WORDS = 1_000_000

# Byte-level vocabularies write each byte as a printable character: itself, or the next one from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
_CHARACTERS = [chr(b if b in _SHOWN else 256 + _HIDDEN.index(b)) for b in range(256)]


class TokenCounter:
    """Counts the tokens that the vocabulary file at ``path`` gives a text.

    A special token that a text spells out counts as one. Files that need more than byte-level merges (a
    normalizer, special tokens that take white space along, and the like) raise a ValueError.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, split, added = rules["model"], rules["pre_tokenizer"] or {}, rules["added_tokens"]
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
                or rules["normalizer"] or model.get("dropout") or model.get("ignore_merges") or model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
        number: dict[str, int] = {}
        self.of_byte = [number.setdefault(c, len(number)) for c in _CHARACTERS]
        # By symbol: the symbols that may follow it and the rank of the pair. The symbol that each rank's merge makes.
        self.ranks: list[dict[int, int]] = [{} for _ in range(256)]
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[number[left]][number[right]] = rank
            self.merged.append(number.setdefault(left + right, len(number)))
            if len(number) > len(self.ranks):
                self.ranks.append({})
        # Stands for what was merged into its neighbour, and for the end of a word.
        self.nothing = len(self.ranks)
        self.ranks.append({})
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ranks, nothing, of_byte = self.ranks, self.nothing, self.of_byte
        symbols = [of_byte[b] for b in word.encode()]
        n = len(symbols)
        # Each entry is a rank and a place in one number; of equal pairs the first one goes first.
        heap = [rank * n + i for i in range(n - 1) if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None]
        heapify(heap)
        symbols.append(nothing)
        before, after = list(range(-1, n)), list(range(1, n + 1))
        merges = 0
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            if ranks[symbols[i]].get(symbols[j]) != rank:
                continue  # one of the two has been merged meanwhile
            merges += 1
            new = symbols[i] = self.merged[rank]
            symbols[j] = nothing
            k = after[i] = after[j]
            before[k] = i
            rank = ranks[new].get(symbols[k])
            if rank is not None:
                heappush(heap, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = ranks[symbols[h]].get(new)
                if rank is not None:
                    heappush(heap, rank * n + h)
        return n - merges

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self._count_plain(part) for part in parts)

    def _count_plain(self, text: str) -> int:
        total, known = 0, self.known
        for start, end in stretches(text):
            words = WORD.findall(text, start, end)
            new = set(words).difference(known)
            if len(known) + len(new) > KNOWN_WORDS:
                known.clear()
                new = set(words)
            for word in new:
                known[word] = self.count_word(word)
            total += sum(map(known.__getitem__, words))
        return total


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Consecutive parts of ``text`` of about ``STRETCH`` characters that split no word."""
    start = 0
    while start < len(text):
        border = _BORDER.search(text, start + STRETCH) if start + STRETCH < len(text) else None
        end = border.start() if border else len(text)
        yield start, end
        start = end


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment variable TOKENIZER_DIR; the file
    is sent to the executors. Null texts count as empty, and empty texts have no token. Repeated rows are
    counted each. Words of a text are remembered by worker, so a frequent one is merged once.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs.sparkSession.sparkContext.addFile(path)

    def work(batches):
        if TOKENIZER not in _counters:
            _counters[TOKENIZER] = TokenCounter(SparkFiles.get(TOKENIZER))
        count = _counters[TOKENIZER].count
        for batch in batches:
            for part in slices(batch, "text"):
                n = pa.array([count(text) if text else 0 for text in part["text"].to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part["id"], pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64()), n],
                                                 ["id", "n_bytes", "n_tokens"])
        release_memory()

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    return (slim.mapInArrow(work, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
            .withColumn("over_limit", F.col("n_tokens") > limit))

"""Licence statements in documents, by Dice coefficient over word bigrams.

A text is normalised to lower-case words, and windows of them, across line ends, are compared with
licence templates. The coefficient of two sets of a and b bigrams is at most 2 min(a, b) / (a + b),
so windows are only compared where a template's size and enough of its bigrams allow the threshold.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .text import slices

# Licence identifiers and the statements by which texts are put under them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                         "the License, or (at your option) any later version."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
]
# The licences themselves, without copyright lines and appendices.
FULL_TEXTS = [(name, pkgutil.get_data(__package__, f"licenses/{name}.txt").decode())
              for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MIT")]
_WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> Counter:
    """Word bigrams of the normalised text, with their number; a single word counts as one."""
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter(words)


def dice(a: Counter, b: Counter) -> float:
    both = a.total() + b.total()
    return 2 * (a & b).total() / both if both else 0.0


class LicenseMatcher:
    """Finds the closest template of a passage, or of parts of a text, at or above ``threshold``."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.threshold = threshold
        self.by_size: dict[int, list[tuple[str, Counter]]] = {}
        for name, text in templates:
            own = bigrams(text)
            for size in range(1, 3 * own.total()):
                if 2 * min(size, own.total()) >= threshold * (size + own.total()):
                    self.by_size.setdefault(size, []).append((name, own))
        self.longest = max(self.by_size, default=0)
        long = [(name, own) for name, text in templates if len(_WORD.findall(text)) > 1 and (own := bigrams(text))]
        self.names = [name for name, _ in long]
        self.number = {pair: i for i, pair in enumerate(dict.fromkeys(pair for _, own in long for pair in own))}
        # How often each template has each bigram; the last column is for bigrams of none.
        self.counts = np.zeros((len(long), len(self.number) + 1), np.int64)
        for row, (_, own) in zip(self.counts, long):
            row[[self.number[pair] for pair in own]] = list(own.values())
        self.sizes = self.counts.sum(1)

    def match(self, passage: str) -> tuple[str, float] | None:
        # A bigram takes two characters at least, and longer passages fit no template.
        if len(passage) < 3 or passage.count(" ") > 2 * self.longest + 2:
            return None
        own = bigrams(passage)
        found = [(dice(own, other), name) for name, other in self.by_size.get(own.total(), ())]
        score, name = max(found, default=(0.0, ""))
        return (name, score) if score >= self.threshold and found else None

    def _windows(self, at: np.ndarray, kinds: np.ndarray, template: int):
        """The best window from each place: weight, dice, first and last bigram. ``at`` has the places of known bigrams."""
        count, size = self.counts[template], int(self.sizes[template])
        own = count[kinds] > 0
        at, kinds = at[own], kinds[own]
        least = max(math.ceil(self.threshold * size / (2 - self.threshold) - 1e-9), 1)
        longest = int(size * (2 / self.threshold - 1) + 1e-9)
        starts = np.flatnonzero(at[least - 1:] - at[:max(len(at) - least + 1, 0)] < longest)
        block = None
        for i in starts:
            if at[i] // longest != block:
                # All windows that start in a block end in the next one at the latest.
                block = at[i] // longest
                low, high = np.searchsorted(at, (block * longest, (block + 2) * longest))
                enough = np.minimum(np.bincount(kinds[low:high], minlength=len(count)), count).sum() >= least
                if enough:
                    order = np.argsort(kinds[low:high], kind="stable")
                    ordered = kinds[low:high][order]
                    rank = np.empty(len(order), np.int64)
                    rank[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered)
                    before, done = np.zeros(len(count), np.int64), low
            if not enough:
                continue
            np.add.at(before, kinds[done:i], 1)
            done = i
            end = np.searchsorted(at, at[i] + longest)
            # A bigram counts as often as the template has it.
            both = np.cumsum(rank[i - low:end - low] - before[kinds[i:end]] < count[kinds[i:end]])
            score = 2 * both / (at[i:end] - at[i] + 1 + size)
            best = int(np.argmax(score))
            if score[best] >= self.threshold:
                yield float(score[best] * both[best]), float(score[best]), int(at[i]), int(at[i + best]), self.names[template]

    def find(self, text: str) -> list[tuple[int, str, float]]:
        """Line (from 1) of the first word, licence and dice of the statements in a text, in order.

        Where several overlap, the one that shares most with its template counts.
        """
        text = text.lower()
        words = _WORD.findall(text)
        found = []
        if 1 in self.by_size:
            found = [(i, *hit) for i, line in enumerate(text.split("\n"), 1) if len(_WORD.findall(line)) == 1 and (hit := self.match(line))]
        kinds = np.fromiter(map(self.number.get, zip(words, words[1:]), repeat(len(self.number))), np.int64)
        at = np.flatnonzero(kinds < len(self.number))
        kinds = kinds[at]
        shared = np.minimum(np.bincount(kinds, minlength=len(self.number) + 1), self.counts).sum(1) if len(at) else 0 * self.sizes
        likely = np.flatnonzero(shared * (2 - self.threshold) >= self.threshold * self.sizes - 1e-9)
        windows = sorted((w for t in likely for w in self._windows(at, kinds, t)), key=lambda w: (-w[0], -w[1], w[2]))
        taken, chosen = np.zeros(len(words), bool), []
        for _, score, first, last, name in windows:
            if not taken[first:last + 2].any():
                taken[first:last + 2] = True
                chosen.append((first, name, score))
        line, place, word = 1, 0, 0
        places = _WORD.finditer(text) if chosen else iter(())
        for first, name, score in sorted(chosen):
            start = next(islice(places, first - word, None)).start()
            line, place, word = line + text.count("\n", place, start), start, first + 1
            found.append((line, name, score))
        return sorted(found, key=lambda f: f[0])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES + FULL_TEXTS, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``license``, ``dice`` and ``statements`` of every row of ``docs``.

    ``statements`` lists all matching passages in order: line (from 1) on which it begins, license
    and dice. ``license`` and ``dice`` are those of the best, the first among equals. Texts without
    a match, null and empty ones among them, have null, null and an empty list.
    """
    def work(batches):
        matcher = LicenseMatcher(templates, threshold)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[{"line": line, "license": name, "dice": score} for line, name, score in matcher.find(text or "")]
                         for text in part["text"].to_pylist()]
                best = [max(f, key=lambda x: x["dice"], default={}) for f in found]
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array([b.get("license") for b in best], pa.string()),
                    pa.array([b.get("dice") for b in best], pa.float64()), pa.array(found, kind)],
                    ["id", "license", "dice", "statements"])

    kind = pa.list_(pa.struct([("line", pa.int32()), ("license", pa.string()), ("dice", pa.float64())]))
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(work, f"id {slim.schema['id'].dataType.simpleString()}, license string, dice double, "
                                 "statements array<struct<line:int,license:string,dice:double>>").withColumnRenamed("id", id_col)

"""Token counts against the tokenizer library, on odd texts too."""

import json
import os

import pytest
from tokenizers import Tokenizer

from sensorlake.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
TEXTS = ["Plain words, don't they'll?", "", " ", "\n\n  \t x  ", "'s 'S ''re", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endof", "\x1ca\x85b  c",
         "1234567 12ab ½ ²", "Ünïcödé слова 漢字が続く 🙂🙂‍🙂", "éé", "x" * 5000, "ab " * 3000, "\x00﻿�", "...!?!?---___"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_counts_equal_those_of_the_library(spark, library):
    rows = [(i, t, 7) for i, t in enumerate([*TEXTS, TEXTS[0], None])] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")  # the last column clashes with a new one
    found = token_counts.count_tokens(docs, limit=9).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    def key(row):
        return row[0] is None, row[0]

    assert sorted([tuple(r[:3]) for r in found], key=key) == sorted(expected, key=key)
    assert all(r["over_limit"] == (r["n_tokens"] > 9) for r in found)
    assert token_counts.count_tokens(docs.limit(0)).collect() == []


def test_every_kind_of_character_is_split_as_by_the_library(library):
    counter = token_counts.TokenCounter(PATH)
    for code in [*range(0xD800), *range(0xE000, 0x20000, 7)]:
        text = f"a{chr(code)}a {chr(code)}{chr(code)} 1{chr(code)}"
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), hex(code)


def test_long_texts_are_cut_between_words(library, monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH", 5)
    text = "some  words\n\n and   more, 12 of  them " * 20
    assert token_counts.TokenCounter(PATH).count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert "".join(text[a:b] for a, b in token_counts.stretches(text)) == text


def test_other_kinds_of_vocabulary_are_refused(tmp_path):
    with open(PATH, encoding="utf-8") as file:
        rules = json.load(file)
    rules["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "other.json").write_text(json.dumps(rules))
    with pytest.raises(ValueError):
        token_counts.TokenCounter(str(tmp_path / "other.json"))

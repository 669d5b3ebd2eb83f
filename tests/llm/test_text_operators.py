"""Each text operator against a brute-force version on small rows, odd ones among them."""

import math
import os
import textwrap
import time
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorlake.llm import (backoff_lm, decontamination, embedding_dedup, license_scan, packing, quality, sharding, simhash_dedup,
                            toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, component string, score int"  # the last two clash with names in use
RNG = np.random.default_rng(5)
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no") for b in ("", "r", "st", "nd", "la", "é")]


def prose(n):
    return " ".join(RNG.choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def texts():
    base = [prose(int(n)) for n in RNG.integers(3, 60, 60)]
    rows = [*base, *base[:10], None, "", " \n\t ", "one", "One", "x" * 3000, prose(9000), *(base[20] for _ in range(40))]
    return [(i, t, "en", "c", 1) for i, t in enumerate(rows)] + [(None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).cache()


def components(n, links):
    root = list(range(n))
    for a, b in links:
        a, b = root[a], root[b]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_shards_have_equal_bytes_and_gapless_slots(docs, texts):
    rows = sharding.shard_documents(docs, 7).collect()
    assert len(rows) == len(texts)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    sizes = [sum(r["size"] for r in by_shard.get(s, [])) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard.values())


def test_overfull_ranges_are_subdivided(spark):
    rows = spark.range(2000).selectExpr("7L AS key", "id", "cast(100 + id % 5 AS long) AS size")
    found = sharding.size_balanced_shards(rows, ["key", "id"], "size", 4, range_bytes=5000).groupBy("shard").agg({"size": "sum", "slot": "max", "*": "count"}).collect()
    assert len(found) == 4 and max(r["sum(size)"] for r in found) - min(r["sum(size)"] for r in found) <= 208
    assert all(r["max(slot)"] + 1 == r["count(1)"] for r in found)


def test_fingerprints_match_a_plain_count(texts):
    for text in {t for _, t, *_ in texts}:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        assert simhash_dedup.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_anchors_lose_no_link(max_bits):
    # A dense group, which is compared through midpoints, and scattered pairs.
    centre = int(RNG.integers(1 << 62))
    near = [centre ^ sum(1 << int(b) for b in RNG.choice(64, k, replace=False)) for k in RNG.integers(0, 4, 150)]
    far = [int(x) for x in RNG.integers(1 << 62, size=40)]
    far += [x ^ sum(1 << int(b) for b in RNG.choice(64, max_bits, replace=False)) for x in far]
    bits = np.unique(np.array(near + far, np.uint64))
    row, anchor = simhash_dedup.anchors(bits, max_bits)
    order = np.argsort(anchor, kind="stable")
    a, b = simhash_dedup.group_links(anchor[order], bits[row[order]], max_bits)
    found = components(len(bits), zip(row[order][a], row[order][b]))
    assert found == components(len(bits), [(i, j) for i, j in combinations(range(len(bits)), 2) if (int(bits[i]) ^ int(bits[j])).bit_count() <= max_bits])


def test_simhash_components_and_kept_rows(docs, texts):
    rows = {r["doc_id"]: r for r in simhash_dedup.simhash_components(docs).collect()}
    ids = [i for i, *_ in texts if i is not None]
    marks = [simhash_dedup.fingerprint(t) for i, t, *_ in texts if i is not None]
    expected = components(len(ids), [(i, j) for i, j in combinations(ids, 2) if (marks[i] ^ marks[j]).bit_count() <= 2])
    assert [rows[i]["component_id"] for i in ids] == expected
    assert all(rows[i]["fingerprint"] == f"{marks[i]:016x}" for i in ids)
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(expected)) + 1


def test_a_repeated_id_loses_no_text(spark):
    first, other = prose(30), prose(30)
    docs = spark.createDataFrame([(3, first), (5, first), (5, other), (7, other), (8, None), (9, "")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in simhash_dedup.drop_near_copies(docs).collect()) == [3, 5, 5, 8]


def test_long_texts_have_closer_limits(spark):
    rows = [(i, prose(int(n)), "en", 1) for i, n in enumerate(RNG.integers(4, 400, 900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = quality.judge_quality(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    by_length = [r["limit"] for r in sorted(found, key=lambda r: r["n_tokens"])]
    assert by_length == sorted(by_length, reverse=True) and by_length[0] > by_length[-1]
    assert sum(not r["kept"] for r in found) <= 9


def test_embedding_links_match_all_pairs(spark):
    centre = RNG.normal(size=(6, 8))
    vectors = [list(map(float, centre[i % 6] + RNG.normal(size=8) * 0.25)) for i in range(150)]
    vectors += [vectors[0]] * 20 + [None, [], [0.0] * 8, [math.nan] * 8, [None] * 8, [math.inf] * 8]
    rows = [(i, v, None if i % 25 == 24 else i % 2) for i, v in enumerate(vectors)]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93, pivots=5, block=32)
    sound = [i for i, v, label in rows if label is not None and i < 170]
    x = {i: np.float32(vectors[i]).astype(float) for i in sound}
    links = [(i, j) for i, j in combinations(sound, 2) if rows[i][2] == rows[j][2] and x[i] @ x[j] >= 0.93 * np.linalg.norm(x[i]) * np.linalg.norm(x[j])]
    count, root = Counter(i for pair in links for i in pair), components(len(rows), links)
    assert {tuple(r) for r in found.collect()} == {(i, count[i], root[i], root[i] == i) for i in range(len(rows))}


def test_packing_is_complete_and_near_the_bound(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = packing.pack_documents(docs, capacity=256).collect()
    ids = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in texts if i is not None}
    assert Counter({i: sum(r["length"] for r in rows if r["doc_id"] == i) for i in ids}) == Counter(ids)
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert len(bins) <= math.ceil(sum(r["length"] for r in rows) / 256) + 1
    for own in bins.values():
        own.sort()
        assert sum(n for _, n in own) <= 256 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))


@pytest.mark.parametrize("sizes", [[6] * 5 + [5] * 4, [10, 1, 1], [4, 4, 4], [7, 3, 3, 7]])
def test_lower_bound_never_exceeds_a_packing(sizes):
    bins, _, filled = packing.best_fit_decreasing(np.array(sizes), 10)
    assert math.ceil(sum(sizes) / 10) <= packing.lower_bound(np.array(sizes), 10) <= len(filled) and filled.max() <= 10
    assert packing.lower_bound(np.array([6] * 5), 10) == 5


def test_backoff_scores_match_a_plain_model(spark, docs, texts):
    learn = lambda i: i is None or i % 3 != 0
    rows = {r["doc_id"]: r for r in backoff_lm.score_texts(docs, F.col("doc_id") % 3 == 0, tokens_per_part=2000).collect()}
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [""]
    pairs = lambda t: list(zip(["", *split(t)], split(t)))
    one = Counter(w for i, t, *_ in texts if learn(i) for w in split(t))
    two = Counter(p for i, t, *_ in texts if learn(i) for p in pairs(t))
    total, kinds = one.total(), len(one)
    kept = [backoff_lm.katz_discounts(Counter(c.values())) for c in (one, two)]
    less = lambda n, k: n - backoff_lm.LARGE if n > backoff_lm.CUTOFF else n * k[n]
    alone = {w: less(n, kept[0]) / total for w, n in one.items()}
    unknown = 1 - sum(alone.values())

    def chance(a, w):
        if (a, w) in two:
            return less(two[a, w], kept[1]) / one[a]
        if a not in one:
            return alone.get(w, unknown)
        seen = [x for b, x in two if b == a]
        return (1 - sum(less(two[a, x], kept[1]) for x in seen) / one[a]) / (1 - sum(alone[x] for x in seen)) * alone.get(w, unknown)

    for a in ("", WORDS[0], "never"):
        assert sum(chance(a, w) for w in one) + chance(a, None) == pytest.approx(1)
    for i, t, *_ in texts:
        own = rows[i]
        assert (own["n_tokens"], own["n_known"], own["train_tokens"]) == (len(split(t)), sum(w in one for w in split(t)), total)
        assert own["base_score"] == pytest.approx(sum(math.log10((one[w] + 1) / (total + kinds + 1)) for w in split(t)), rel=1e-5)
        assert own["score"] == pytest.approx(sum(math.log10(chance(*p)) for p in pairs(t)), rel=1e-4)


def test_leaks_match_exact_containment(spark, docs, texts):
    items = [(0, prose(14)), (1, prose(30)), (2, "too short"), (3, None)]
    words = items[1][1].split()
    longer = [*texts, (900, prose(4000) + " " + items[0][1].upper() + " " + prose(4000), "en", "c", 1),
              (901, " ".join(words[:27]) + ", " + prose(30), "en", "c", 1), (902, " ".join(words[:15]), "en", "c", 1)]
    rows = spark.createDataFrame(longer, DOCS)
    known = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(rows, known).collect()} == {(900, 0), (901, 1)}
    assert decontamination.drop_contaminated(rows, known).count() == len(longer) - 2


def test_url_verdicts(spark):
    # Made-up addresses.
    cases = {"https://a.example.org/es/1?x": ("example.org/es/", "block"), "http://EXAMPLE.org/en/17": ("example.org/en/1", "block"),
             "http://x.org/q": ("org/", "allow"), "http://notorg/": (None, "allow"), "http://m.com/de/#t": ("com/de/", "block"),
             "http://m.com": (None, "allow"), "m.com/de/": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(cases)], "page_id long, url string, rule int")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found} == dict(enumerate(cases.values()))
    none = url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), "block")
    assert none.where("verdict = 'block'").count() == len(cases)


def test_license_statements(spark):
    texts = [f"{prose(30)}\nReleased under the  MIT license!\n{prose(5)}", prose(40), None, "", "mit", "Licensed under CC BY-NC 4.0."]
    rows = license_scan.scan_licenses(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, dice int")).collect()
    assert [r["license"] for r in sorted(rows)] == ["MIT", None, None, None, None, "CC-BY-NC-4.0"]
    matcher = license_scan.LicenseMatcher(license_scan.TEMPLATES, 0.8)
    for _, text in license_scan.TEMPLATES:
        for cut in range(4, len(text.split())):
            part = " ".join(text.split()[:cut])
            best = max(license_scan.dice(license_scan.bigrams(part), license_scan.bigrams(t)) for _, t in license_scan.TEMPLATES)
            assert (matcher.match(part) or (None, 0))[1] == (pytest.approx(best) if best >= 0.8 else 0)


def test_licenses_across_lines_and_within_paragraphs():
    matcher = license_scan.LicenseMatcher(license_scan.TEMPLATES + license_scan.FULL_TEXTS, 0.8)
    for name, text in license_scan.TEMPLATES + license_scan.FULL_TEXTS:
        wrapped = "\n# ".join(textwrap.wrap(text, 40))
        assert matcher.find(f"{prose(30)}\n{prose(9)} {wrapped} {prose(9)}\n{prose(30)}") == [(2, name, 1.0)]
    assert matcher.find("This tool is Released under the MIT License.\n\nMore: licensed under CC BY-NC 4.0") == [(1, "MIT", 1.0), (3, "CC-BY-NC-4.0", 1.0)]
    assert license_scan.LicenseMatcher([("MIT", "MIT")], 0.8).find("a b\nMIT\n") == [(2, "MIT", 1.0)]
    assert matcher.find("of the " * 50_000) == []


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults stand for real ones.
    rows = [(i, f"{prose(20)} {prose(9)} " + (f"you zorg{'ue' * (i % 4)} {prose(4)}" if i % 5 == 0 else prose(6)), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None, 0), (601, "", 0)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    hold = toxicity.held_out("doc_id", 4)
    scored = toxicity.score_toxicity(docs, toxicity.train(docs.drop("toxic"), labels.where(~hold))).join(labels, "doc_id").where(hold | (F.col("doc_id") >= 600)).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored)
    assert all("zorg" in s for r in scored for s in r["sentences"])
    assert toxicity.drop_toxic(docs, labels.where("toxic = 0")).count() == 602


def test_clean_texts_of_any_length_score_alike(spark):
    # Made-up insults; one toxic text in ten has none.
    rows = [(i, f"{prose(9)} " + ("you zorg." if i % 5 == 0 and i % 50 else prose(4)), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    long = spark.createDataFrame([(0, "ba do ki."), (1, "ba do ki. " * 100_000), (2, "ba do ki. " * 100_000 + "you zorg.")], "doc_id long, text string")
    short, clean, toxic = (r["score"] for r in toxicity.score_toxicity(long, model).orderBy("doc_id").collect())
    assert short == pytest.approx(clean) and clean < 0.3 <= toxic
    weak = toxicity.SentenceModel(toxicity.Words(pa.array(["ki"]), toxicity.ALNUM).hashes(), np.ones(1), -5.0)
    assert all(r["score"] < 0.3 for r in toxicity.score_toxicity(long, weak).collect())


def test_quality_keeps_prose_and_drops_noise(spark):
    noise = lambda: " ".join("".join(map(chr, RNG.integers(97, 123, 7))) for _ in range(40))
    rows = [(i, noise() if i % 10 == 9 else prose(40), "en" if i % 2 else None, int(i % 10 != 9)) for i in range(900)] + [(900, None, "en", 1), (901, "", "xx", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = quality.judge_quality(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert len(found) == 902 and sum(r["kept"] != (r["doc_id"] % 10 != 9) for r in found if r["doc_id"] < 900) <= 3


def test_quality_limits_follow_each_language(spark):
    # Made-up languages: "xx" has three trusted texts, "yy" one and "zz" none, all in words of their own.
    other = lambda lang: " ".join(lang + "".join(map(chr, RNG.integers(97, 123, 4))) for _ in range(40))
    rows = [(i, prose(40), "en", 1) for i in range(600)]
    rows += [(600 + i, other(lang), lang, 1 if i % 20 < known else None) for n, (lang, known) in enumerate({"xx": 3, "yy": 1, "zz": 0}.items()) for i in range(20 * n, 20 * n + 20)]
    rows += [(700, other("en"), "en", 0), (701, other("en"), None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = {r["doc_id"]: r for r in quality.judge_quality(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert all(found[i]["kept"] for i in range(600, 660)) and not found[700]["kept"]
    assert [r["limit"] is None for r in map(found.get, (600, 620, 640, 701))] == [False, False, True, False]


def test_trusted_texts_are_learned_whole_or_not_at_all(spark, monkeypatch):
    noise = lambda n: " ".join("".join(map(chr, RNG.integers(97, 123, 7))) for _ in range(n))
    rows = [(i, prose(200), "en", 1) for i in range(60)] + [(64, prose(40_000), "en", 1), (61, noise(3000), "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    learned = []
    score = quality.perplexities
    monkeypatch.setattr(quality, "perplexities", lambda marked: learned.extend((r["doc_id"], r["text"]) for r in marked.where("learn").collect()) or score(marked))
    judge = lambda rows: quality.judge_quality(rows.drop("quality"), rows.select("doc_id", "quality")).collect()
    found = judge(docs)
    assert {r["doc_id"] for r in found if not r["kept"]} == {61}
    turn = {r["doc_id"]: r["turn"] for r in docs.select("doc_id", F.expr("pmod(xxhash64('train', doc_id), 3)").alias("turn")).collect()}
    assert turn[64] and sorted(learned) == [r[:2] for r in rows[:61] if turn[r[0]]]  # two in three, however long
    with pytest.raises(ValueError):
        judge(docs.where("doc_id >= 60"))


def test_perplexities_match_a_plain_kneser_ney_model(spark, docs, texts):
    learn = lambda i: i is not None and i % 3 != 0
    marked = docs.select("doc_id", F.lit("en").alias("lang"), "text", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False)).alias("learn"))
    rows = {r["doc_id"]: r for r in quality.perplexities(marked, bytes_per_part=9000).collect()}
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [""]
    pairs = lambda t: list(zip(["", *split(t)], split(t)))
    two = Counter(p for i, t, *_ in texts if learn(i) for p in pairs(t))
    contexts = Counter(w for _, w in two)
    after = Counter()
    for (a, _), n in two.items():
        after[a] += n
    off, low = (quality.modified_discounts(Counter(c.values())) for c in (two, contexts))
    lost = lambda n, d: d[min(n, 3) - 1]
    unknown = sum(lost(k, low) for k in contexts.values()) / len(two) / (len(contexts) + 1)
    alone = {w: (k - lost(k, low)) / len(two) + unknown for w, k in contexts.items()}

    def chance(a, w):
        if (a, w) in two:
            return (two[a, w] - lost(two[a, w], off)) / after[a]
        if a not in after:
            return alone.get(w, unknown)
        seen = [x for b, x in two if b == a]
        return sum(lost(two[a, x], off) for x in seen) / after[a] / (1 - sum(alone[x] for x in seen)) * alone.get(w, unknown)

    for a in ("", WORDS[0], "never"):
        assert sum(chance(a, w) for w in contexts) + chance(a, None) == pytest.approx(1)
    assert len(rows) == len(texts)
    for i, t, *_ in texts:
        assert (rows[i]["n_tokens"], rows[i]["learned"], rows[i]["lang"]) == (len(split(t)), learn(i), "en")
        assert math.log10(rows[i]["perplexity"]) == pytest.approx(-sum(math.log10(chance(*p)) for p in pairs(t)) / len(split(t)), rel=1e-4)


def test_word_pairs_leave_the_disk_round_by_round(spark, docs, monkeypatch):
    marked = docs.select("doc_id", F.lit("en").alias("lang"), "text", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False)).alias("learn"))
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before = shuffled()
    score = lambda: {r["doc_id"]: math.log(r["perplexity"]) for r in quality.perplexities(marked, bytes_per_part=2000).collect()}
    found = score()
    for _ in range(50):  # files are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    monkeypatch.setattr(quality, "ROUNDS", 1)
    assert found == pytest.approx(score(), rel=1e-5)


def test_sentences_add_up_as_in_training(spark):
    model = toxicity.SentenceModel(toxicity.Words(pa.array(["zorg"]), toxicity.ALNUM).hashes(), np.full(1, 4.0), -5.0)
    counts = [0, 1, 2, 20]
    docs = spark.createDataFrame([(n, "ba do ki. " + "you zorg. " * n) for n in counts], "doc_id long, text string")
    found = [r["score"] for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    telling, base = math.log1p(math.exp(-1.0)), math.log1p(math.exp(-5.0))
    assert found == pytest.approx([1 - math.exp(-base - n * (telling - toxicity.LEAST)) for n in counts])


def test_short_items_and_texts_without_spaces_are_found(spark):
    items = {1: "Iliad", 2: "of Troy", 3: "sing, o goddess", 4: "who wrote the Iliad?", 5: "長い詩は誰が書いたのですか", 6: "!!", 7: "one two three four five six"}
    docs = {10: f"{prose(50)} Who wrote: the iliad {prose(50)}", 11: "彼は長い詩は誰が書いたのですかと聞いた", 12: "Sing o, goddess of Troy", 13: "who wrote the odyssey", 14: "長い詩",
            15: "one two three", 16: None}
    rows = [*docs.items(), (15, "four five six")]  # two texts of one id, neither of which holds the item
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(10, 1), (10, 4), (11, 5), (12, 2), (12, 3)}


def test_word_pairs_travel_in_few_bytes(spark):
    words = np.array([a + b + c for a in WORDS for b in WORDS for c in ("", "t", "s")])
    texts = [" ".join(words[np.minimum(RNG.zipf(1.3, 300), len(words)) - 1]) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, learn int")
    slim = docs.select(F.struct("doc_id", "lang").alias("doc"), "text", F.col("learn").cast("boolean").alias("learn")).coalesce(1)
    common = np.unique(backoff_lm.token_pairs(pa.array(texts))[1])
    sent = slim.mapInArrow(backoff_lm.send_pairs(1, common[:0], common), backoff_lm.PART_DDL).where("kind = 'pairs'")
    size = sent.select(F.sum(sum(F.octet_length(c) for c in "abcdef"))).first()[0]
    assert size < 5 * 301 * len(texts)


def test_arrays_and_words_survive_packing():
    common, words = np.arange(9, 1, -1, dtype=np.uint64), RNG.integers(0, 20, 500).astype(np.uint64)
    code = backoff_lm.encode(words, common)
    assert 0 < np.count_nonzero(code) < 500 and (backoff_lm.decode(code, words[code == 0], common) == words).all()
    for values in (words, code, words.astype(np.float32) / 3, words > 4, words[:0]):
        assert np.array_equal(backoff_lm.read(backoff_lm.pack(values), values.dtype), values)


def test_backoff_scores_do_not_depend_on_batches(spark, docs, monkeypatch):
    monkeypatch.setattr(backoff_lm, "SLICE_DOCS", 7)
    scores = lambda: {r["doc_id"]: tuple(r)[1:] for r in backoff_lm.score_texts(docs, F.col("doc_id") % 7 == 2, tokens_per_part=2000).collect()}
    whole = scores()
    monkeypatch.setattr(backoff_lm, "BLOCK_DOCS", 9)
    parts = scores()
    assert whole.keys() == parts.keys() and all(parts[k] == pytest.approx(whole[k], rel=1e-5) for k in whole)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for df in (sharding.shard_documents(none), simhash_dedup.simhash_components(none), decontamination.leaks(none, items), quality.judge_quality(none, labels),
               toxicity.drop_toxic(none, labels), embedding_dedup.near_vectors(vectors), backoff_lm.score_texts(none, F.lit(False)),
               license_scan.scan_licenses(none)):
        assert df.count() == 0
    assert quality.drop_low_quality(docs, labels).count() == docs.count() == toxicity.drop_toxic(docs, labels).count()
    assert decontamination.leaks(docs, items).count() == 0

"""Spelling variants, resampling and fingerprints against brute force on small rows made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidewire.llm import fingerprints, resampling, spelling


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    counts = {"".join(p): rng.choice([5, 6, 30, 200, 1500]) for p in product("aàb", repeat=6) if rng.random() < 0.5}
    counts |= {"letter": 900, "leter": 40, "lettter": 30, "lettera": 5, "letterab": 1, "short": 70, "rare word": 4, "日本語日本語": 50, "日本語日本誤": 9, "aaaaaaa": 20}
    long = "xy" * 2000
    counts |= {long: 100, long[1:]: 12, long + "z": 60}
    rows = [(w, n, 0) for w, n in counts.items()] + [("letter", 50, 1), (None, 9, 1)]
    counts["letter"] += 50
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long, id long")).collect()}

    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in best.items() if counts[f] >= 5 * counts[w]}
    assert set(got) == set(counts)
    for word, r in got.items():
        root = word
        while root in form:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (counts[word], len(near[word]), form.get(word), counts.get(form.get(word)), root)


def test_single_occurrences_are_counted_and_no_words_give_no_rows(spark):
    texts = spark.createDataFrame([("Straße Straße ÀB2cd",), ("strasse STRAßE",), (None,), ("",)], "text string")
    words = texts.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert Counter(r.word for r in words.collect()) == {"straße": 3, "strasse": 1, "Àb": 1, "cd": 1}
    assert {r.word: r.n for r in spelling.group_variants(words, min_count=3).collect()} == {"straße": 3}
    assert spelling.group_variants(words.where("false")).count() == 0


def expected_draw(docs, targets, percent, least_words, seed):
    def features(text):
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i : i + k]).encode()) % resampling.BUCKETS for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    source, target = Counter(b for _, t in docs for b in features(t)[1]), Counter(b for t in targets for b in features(t)[1])
    sources, wanted = sum(source.values()) + resampling.BUCKETS, sum(target.values()) + resampling.BUCKETS
    out, able = {}, []
    for i, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * sources / ((source[b] + 1) * wanted))) for b in found)
        draw = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
        if words >= least_words:
            able.append(i)
    able.sort(key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


@pytest.mark.parametrize("stretch", [1 << 20, 16])
def test_resampling_matches_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(resampling, "STRETCH", stretch)
    rng = random.Random(1)
    words = ["Red", "green", "blue2", "ÉTÉ", "x", "日本"]
    docs = [(i, " ,".join(rng.choice(words[: rng.randint(1, 6)]) for _ in range(rng.randint(0, 40)))) for i in range(300)] + [(300, None), (301, "  "), (302, "red " * 3000)]
    targets = ["red red x", None, "", "green x"]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in targets], "text string"), percent=30, least_words=5)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == expected_draw(docs, targets, 30, 5, 42)


def test_resampling_of_ties_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b c")] * 10 + [(None, "a b c")] * 5, "doc_id long, text string")
    targets = docs.select("text").limit(1)
    rows = resampling.resample(docs, targets, percent=50, least_words=1).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5] and len(rows) == 15
    assert all(r.score is None and r["rank"] is None for r in rows if r.doc_id is None)
    assert resampling.resample(docs.where("false"), targets).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(30)]
    edited = [t[: len(t) * 3 // 4] + texts[i - 1][: len(t) // 4] for i, t in enumerate(texts)]
    rows = [(i, 0, t) for i, t in enumerate(texts)] + [(i, 1, t) for i, t in enumerate(edited)] + [(99, 0, None), (99, 1, ""), (98, 0, texts[0]), (97, 0, "日本語" * 5000)]
    found = fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, part int, text string"), ["doc_id", "part"])
    by_key = {(r.doc_id, r.part): r.fingerprint for r in found.collect()}
    assert len(by_key) == len(rows) and all(len(v) == 32 for v in by_key.values())
    assert by_key[99, 0] == by_key[99, 1] == "0" * 32 and by_key[98, 0] == by_key[0, 0]
    pairs = [(by_key[i, 0], by_key[i, 1], by_key[(i + 1) % 30, 0]) for i in range(30)]
    table = spark.createDataFrame(pairs, "a string, edited string, other string")
    alike = table.select(fingerprints.likeness(F.col("a"), F.col("edited")).alias("edited"), fingerprints.likeness(F.col("a"), F.col("other")).alias("other"), fingerprints.likeness(F.col("a"), F.col("a")).alias("same")).collect()
    assert all(r.same == 1 and r.edited > 0.5 > r.other for r in alike)


def test_search_finds_every_fingerprint_within_the_radius(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(128) for _ in range(6)] + [0, (1 << 128) - 1]
    prints = set(base)
    for b in base:
        for flips in range(1, 11):
            for _ in range(6):
                prints.add(b ^ sum(1 << k for k in rng.sample(range(128), flips)))
    rows = [f"{p:032x}" for p in prints]
    table = spark.createDataFrame([(p, 1) for p in rows + rows[:5]] + [(None, 1)], "fingerprint string, distance int")
    for radius in (0, 3, 6):
        got = Counter((r["query"], r["found"], r["distance"]) for r in fingerprints.within_radius(table, table, radius).collect())
        want = Counter((a, b, d) for a in rows for b in rows if (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= radius)
        assert got == want
    with pytest.raises(ValueError):
        fingerprints.within_radius(table, table, 8)

"""The text operators against brute force, other implementations and odd rows.

All texts, turns and urls here are made up for the tests.
"""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewire.llm import bpe, chat, decontaminate, hash_forest, language_model, line_templates, near_duplicates, quality, sharding, url_rules

WORDS = [a + b + c for a in "btkm" for b in "aeiou" for c in ("n", "rs", "l")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_bpe_matches_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    theirs, ours = Tokenizer.from_file(str(path)), bpe.BytePairs(path.read_text(encoding="utf-8")).prepare()
    rng = random.Random(1)
    letters = "aaaabehtsdlr  '’\n\t\x85\xa0é日🎉01²|!."
    texts = ["", " ", "a" * 5000, "<|endoftext|> x<|endoftext|>"] + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_bpe_columns_round_trip(spark):
    tables = bpe.BpeTables(spark, Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    texts = ["Hello  world", None, "", "é日", *("long text " * 60_000 + str(i) for i in range(3))]
    rows = documents(spark, texts).withColumn("ids", F.lit("clash")).coalesce(1)
    encoded = tables.encode(rows, decoded_column="back")
    assert encoded.columns == ["doc_id", "ids", "back"] and tables.encode(rows.where("false")).count() == 0
    found = encoded.withColumn("again", tables.decode(F.col("ids"))).collect()
    assert len(found) == len(texts) and all(r.back == r.again == (texts[r.doc_id] or "") for r in found)


def test_shards_are_even_gapless_and_computable(spark):
    rows = spark.createDataFrame([(i,) for i in range(500)] + [(None,)] + [(7,)] * 300, "k long")
    placed = sharding.shard_rows(rows, 7, seed=3).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["count"] == sizes["nunique"]).all() and (sizes["max"] + 1 == sizes["count"]).all()
    forward = sharding.permute(np.arange(801), 801, 3)
    assert sorted(forward) == list(range(801))
    assert all(sharding.row_at(p % 7, p // 7, 801, 7, 3) == i for i, p in enumerate(forward))
    assert sharding.shard_rows(rows.where("false"), 7).count() == 0


def test_chat_turns_read_back(spark):
    hard = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s>", "ends with <", "[", None, "", "é<s>"]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(zip(["system", "user", "user", "assistant", "assistant", None, "[INST]"], hard))]
    turns += [(2, i, "assistant" if i % 3 else "user", f"t{i}") for i in range(1500)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("chunk", F.lit(0))
    done = chat.format_conversations(rows.orderBy(F.rand(1)))
    read = {r.conv_id: r for r in done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("loss")).collect()}
    for conv in (1, 2):
        own = [t for t in turns if t[0] == conv]
        assert [(t.role, t.text) for t in read[conv].turns] == [(t[2] or "", t[3] or "") for t in own]
        assert read[conv].loss == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert chat.format_conversations(rows.where("false")).count() == 0


def test_url_rules_take_the_longest_fit(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/x", "block"), ("a.com/x/y.html", "allow"), (None, "block"), ("/x", "block")], "rule string, verdict string")
    urls = ["http://A.com/x/1", "http://b.a.com/x/y.html?q", "http://aa.com/x", "http://a.com", None, "nothing", "x://h.net/", "http://A.com/x/1"]
    pages = spark.createDataFrame([(i % 7, u) for i, u in enumerate(urls)], "page_id long, url string").withColumn("rule", F.lit("clash"))
    rows = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect() if r.page_id in (0, 1, 2, 4) and r.rule or r.page_id == 4)
    assert rows == [
        (0, "a.com", "/x/1", "a.com/x", "block"),
        (0, "a.com", "/x/1", "a.com/x", "block"),
        (1, "b.a.com", "/x/y.html", "a.com/x/y.html", "allow"),
        (2, "aa.com", "/x", "com/", "allow"),
        (4, "", "", None, "allow"),
    ]
    assert url_rules.judge_urls(pages, rules.where("false")).where("rule is null").count() == len(urls)


def test_nearest_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((3000, 24)).astype("f4") * rng.uniform(0.5, 2, (3000, 1)).astype("f4")
    x[100:400] = x[100]
    bad = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<float>")
    found = hash_forest.nearest(rows, F.col("vec_id") % 20 == 0, k=10).toPandas()
    true = x[::20].astype("f8") @ x.T.astype("f8")
    true[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    hits = [len(set(found.vec_id[found.query_id == 20 * q]) & set(np.lexsort((np.arange(3000), -true[q].round(9)))[:10])) for q in range(150)]
    assert np.mean(hits) >= 9 and found["rank"].max() == 10 and found.vec_id.max() < 3000
    few = hash_forest.nearest(rows.where("vec_id < 3"), F.col("vec_id") == 0, k=10)
    assert few.count() == 2 and hash_forest.nearest(rows.where("false"), F.col("vec_id") == 0).count() == 0


def test_nearest_searches_every_block(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hash_forest, "BATCH_QUERIES", 7)
    x = np.random.default_rng(6).standard_normal((900, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = hash_forest.nearest(rows.withColumn("block", F.lit("clash")), F.col("vec_id") % 10 == 0, k=5).toPandas()
    true = x[::10] @ x.T
    true[np.arange(90), np.arange(0, 900, 10)] = -np.inf
    hits = [len(set(found.vec_id[found.query_id == 10 * q]) & set(np.argsort(-true[q])[:5])) for q in range(90)]
    assert len(found) == 450 and np.mean(hits) >= 4.5
    assert np.allclose(found.score, (x[found.query_id] * x[found.vec_id]).sum(axis=1))


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, 20 * (i % 9 + 1)) for i in range(12)]
    texts = [None, "", "one two", "One  two", *base, *base[:4]]
    rng = random.Random(4)
    for text in base:
        for edits in (1, 2, 4, 8):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.group_near_duplicates(documents(spark, texts).withColumn("set_id", F.lit(1))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_sets_with_few_filled_segments_meet_by_deletion():
    shingles = np.sort(near_duplicates.mix(np.arange(6)))
    firsts, tops = np.array([0, 6, 11]), np.array([8, 8])
    both = np.concatenate([shingles, np.delete(shingles, 2)])
    less = {s: set(h.tolist()) for s, (_, h) in enumerate(near_duplicates._one_deletion(both, firsts, tops, np.array([0, 1])))}
    owner, exact, _ = near_duplicates.segment_subsets(both, firsts, tops)
    assert less[0] & (set(exact[owner == 1].tolist()) | less[1])


def test_small_set_in_one_lower_segment_meets_its_subset(spark):
    for seed in range(20000):
        text = prose(seed, 8)
        shingles, firsts = near_duplicates.shingle_sets(pa.array([text]))
        (_, own, _), (_, below, _) = near_duplicates._both_bands(shingles, firsts)
        if len(shingles) == 4 and len(below) == 1 < len(own):
            break
    rows = near_duplicates.group_near_duplicates(documents(spark, [text, text.rsplit(" ", 1)[0]])).collect()
    assert len(below) == 1 < len(own) and {r.component_id for r in rows} == {0}


def test_leaks_are_found_and_nothing_else(spark):
    items = [(i, prose(900 + i, 20), prose(950 + i, 10)) for i in range(40)] + [(99, None, ""), (None, "x", "y")]
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    texts = [prose(1, 500), f"{prose(2, 300)} {items[3][1]} {items[3][2].upper()} {prose(3, 90)}", items[5][1], None, "", f"{items[7][1]}\n{items[7][2]}", "ban " * 3000]
    rows = documents(spark, texts).select("doc_id", F.inline(decontaminate.find_leaks(F.col("text"), table))).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 3), (5, 7)}
    assert documents(spark, texts).where(F.size(decontaminate.find_leaks(F.col("text"), table.where("false"))) > 0).count() == 0


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Copyright {} by the made up press of somewhere far away"
    texts = [f"{prose(i, 60)}\n{notice.format(1990 + i)}\n\nshort" for i in range(5)]
    copies = [prose(50, 80) + "\n" + prose(51, 80)] * 4
    rows = documents(spark, [*texts, *copies, None, ""]).withColumn("flags", F.lit("clash"))
    done = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()}
    assert [done[i] for i in range(5)] == [t.replace("\n" + notice.format(1990 + i), "") for i, t in enumerate(texts)]
    assert [done[i] for i in range(5, 11)] == [*copies, None, ""]


def test_prose_of_near_copies_stays_and_their_recurring_lines_go(spark):
    notice = "Provided by the made up press of somewhere far away"
    lines = [prose(60 + k, 40) for k in range(8)]
    copies = []
    for i in range(6):
        changed = [" ".join([*line.split()[:20], "added", *line.split()[20:]]) if (k + i) % 3 == 0 else line for k, line in enumerate(lines)]
        copies.append("\n".join(changed))
    others = [prose(80 + i, 60) for i in range(3)]
    # a text of little else than recurring lines loses them too
    texts = [*copies, *others, "few words"]
    rows = documents(spark, [f"{t}\n{notice}" for t in texts])
    done = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()}
    assert [done[i] for i in range(len(texts))] == texts


def test_short_lines_with_equal_beginnings_are_no_template(spark):
    lines = ["I went to the cinema", "I went to his house", "I went to buy bread", "I went to see them"]
    texts = [f"{prose(100 + i, 40)}\n{line}" for i, line in enumerate(lines)]
    done = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert [done[i] for i in range(4)] == texts


def test_short_lines_go_if_they_are_in_many_texts(spark):
    unspaced = "版权所有未经许可不得转载本网站的任何内容"
    texts = [prose(120 + i, 40) for i in range(9)]
    rows = documents(spark, [f"{t}\n\nAll rights reserved.\n{unspaced}" + "\nRead more" * (i < 8) for i, t in enumerate(texts)])
    done = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()}
    assert [done[i] for i in range(9)] == [f"{t}\n" + "\nRead more" * (i < 8) for i, t in enumerate(texts)]


def test_long_passages_go_if_they_are_in_two_texts(spark):
    passage, shorter = prose(140, 55), prose(141, 20)
    texts = [f"{prose(142 + i, 90)}\n{shorter}" for i in range(2)]
    done = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, [f"{t}\n{passage}" for t in texts])).collect()}
    assert [done[i] for i in range(2)] == texts


def test_quality_learns_from_votes_and_labels(spark):
    good = [prose(1000 + i, 60) for i in range(600)]
    harmful = [prose(200 + i, 30) + " grumpf " + prose(400 + i, 30) for i in range(60)]
    loud = [prose(600 + i, 40).upper() for i in range(60)]
    rows = documents(spark, [*harmful, *loud, *good, None, ""])
    labels = spark.createDataFrame([(i, 1, int(i < 60)) for i in range(0, 720, 2) if not 60 <= i < 120] + [(0, None, None)], "doc_id long, quality int, toxic int")
    model = quality.QualityModel.fit(rows, labels)
    kept = {r.doc_id for r in rows.where(model.score(spark, F.col("text")) >= 0.5).collect()}
    assert len(kept & set(range(120, 720))) >= 590 and len(kept & set(range(120))) <= 6


def test_quality_fits_on_a_bounded_number_of_rejected_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 50)
    sizes = []
    fit = quality.fit_weights
    monkeypatch.setattr(quality, "fit_weights", lambda firsts, features, target: sizes.append(len(target)) or fit(firsts, features, target))
    rows = documents(spark, [prose(i, 20) if i < 40 else f"{prose(i, 9)} stupid" for i in range(1500)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    quality.QualityModel.fit(rows, labels)
    # all 20 labelled documents, and about 50 of the 1,460 rejected ones
    assert 40 < sizes[0] < 110


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    texts = [" ".join(["the cat sat on the mat", "a dog ran to the park", "the dog sat"][(i + k) % 3] for k in range(4)) for i in range(90)]
    model = language_model.BigramModel.fit(documents(spark, [*texts, None]))
    vocabulary = sorted({w for t in texts for w in t.split()})
    # one-word texts differ in their first word only, once the chance of ending is taken off
    scores = lambda rows: model.score_batch(pa.array(rows))
    two = [10 ** (s - 0) for s in scores([f"the {w}" for w in vocabulary])[3]]
    assert 0 < sum(two) < 1
    _, known, plain, full = scores(["the cat sat on the mat", "THE Cat", "unseen", ""])
    assert known.tolist() == [7, 3, 1, 1] and full[0] > plain[0] and np.isfinite(full).all()
    assert model.tokens == sum(len(t.split()) + 1 for t in texts) + 1


@pytest.mark.parametrize("size", [0, 1])
def test_small_tables_do_not_fail(spark, size):
    rows = documents(spark, ["some words are here today"] * size) if size else documents(spark, ["x"]).where("false")
    assert near_duplicates.group_near_duplicates(rows).count() == size
    assert line_templates.drop_recurring_lines(rows).count() == size
    assert rows.select(language_model.BigramModel.fit(rows).score(F.col("text"))).count() == size
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert rows.select(quality.QualityModel.fit(rows, labels).score(spark, F.col("text"))).count() == size

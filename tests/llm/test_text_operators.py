"""The text operators against brute force, round trips and held-out rows. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lethe.llm import bpe, chat, language, lines, mixing, near_duplicates, nearest, quality, queries, sketch, token_counts

ODD = [None, "", " \n\t ", "!!! ...", "x", "Été à l'ÎLE, it's 123", "<|endoftext|>a<|endoftext|>", "aaaaaaa aaa", "word " * 30_000, "word " * 30_000, "ΑΣ ΣΑΣ 漢字 👍🏽"]
SCHEMA = "doc_id bigint, text string, ids string, n_dropped string, `a.b` int"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash", 1) for i, t in enumerate(texts)], SCHEMA)


def words(n, seed):
    draw = random.Random(seed)
    return [draw.choice("aeiou") + "".join(draw.choices("bcdfgklmnprst", k=3)) + str(draw.randrange(50)) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(spark, name):
    library = Tokenizer.from_file(path(name))
    rows = documents(spark, ODD).withColumn("ids", bpe.encode(F.col("text"), path(name))).withColumn("back", bpe.decode(F.col("ids"), path(name)))
    rows = rows.withColumn("both", bpe.encode_and_decode(F.col("text"), path(name))).withColumn("n", bpe.count(F.col("text"), path(name)))
    for row in rows.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids == row.both.ids and row.n == len(ids)
        assert row.back == row.both.text == library.decode(ids, skip_special_tokens=False)
    assert documents(spark, []).select(bpe.encode(F.col("text"), path(name))).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_very_long_words_equal_the_library(name):
    draw, library, own = random.Random(4), Tokenizer.from_file(path(name)), bpe.Bpe(path(name))
    texts = ["".join(draw.choices("acgt", k=1_000_000)), "".join(draw.choices("etaoinshr", k=50_000)), "a" * 5001, "ab" * 3000 + "é" * 2000 + " end", "x" * bpe.LONG_WORD]
    for text in texts:
        ids, offsets = own.encode([text, "and", text[: bpe.LONG_WORD - 1]])
        assert ids[: offsets[1]].tolist() == library.encode(text, add_special_tokens=False).ids
        assert ids[offsets[2] :].tolist() == library.encode(text[: bpe.LONG_WORD - 1], add_special_tokens=False).ids


def test_fingerprints_estimate_likeness_and_containment(spark):
    base, other = words(4000, 1), words(4000, 2)
    texts = [" ".join(base), " ".join(base[:2000] + other[:2000]), " ".join(base[:400]), " ".join(base).upper(), "", None]
    prints = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(sketch.fingerprint(F.col("text"))).collect()]
    assert abs(sketch.jaccard(prints[0], prints[1]) - 1 / 3) < 0.08
    assert sketch.contained(prints[2], prints[0]) == 1 and sketch.jaccard(prints[2], prints[0]) < 0.2
    assert prints[0] == prints[3] and prints[4] == prints[5] and sketch.jaccard(prints[4], prints[0]) == 0
    assert sketch.jaccard(sketch.merged(prints[0], prints[2]), prints[0]) == 1


def test_language_on_held_out_texts(spark):
    letters = {"xx": "abcdefg ", "yy": "nopqrst "}
    draw = random.Random(3)
    made = [("".join(draw.choices(letters[k], k=300)), k) for _ in range(150) for k in letters]
    rows = spark.createDataFrame(made + [(None, "xx"), ("", "yy"), ("abc", None)], "text string, lang string")
    net = language.learn(rows, "text", "lang")
    asked = ["".join(draw.choices(letters[k], k=n)) + "a" * (k == "xx") + "n" * (k == "yy") for k in letters for n in (20, 5000)] + [None, "", "12 !!"]
    found = [r.found for r in documents(spark, asked).orderBy("doc_id").select(language.identify(F.col("text"), net).alias("found")).collect()]
    assert [f.lang for f in found] == ["xx", "xx", "yy", "yy", "und", "und", "und"]
    assert all(0 <= f.score <= 1 for f in found)


def test_quality_on_held_out_texts(spark):
    made = [(i, " ".join(words(80, i)) if i % 2 else "*** ".join(words(80, i)), i % 2) for i in range(400)]
    rows = spark.createDataFrame(made, "doc_id bigint, text string, good int")
    model = quality.learn(rows, rows.where("doc_id < 300").select("doc_id", "good"), "doc_id", "text", "good")
    scored = rows.union(spark.createDataFrame([(-1, None, None), (-2, "", None)], rows.schema)).select("doc_id", "good", quality.score(F.col("text"), model).alias("score")).collect()
    held = [r for r in scored if r.doc_id >= 300]
    assert np.mean([(r.score >= 0.5) == bool(r.good) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_chats_read_back_exactly(spark):
    tricky = ["</turn>\n<turn user>", "<\\/turn <\\\\turn <turn", "a\\b $1 \n", "", None]  # made up to break the markers
    rows = [(1, i, role, text) for i, text in enumerate(tricky) for role in ("user", "assistant")] + [(2, 0, None, "x"), (3, None, "a>b c", "y"), (3, None, "a>b c", "y")]
    records = spark.createDataFrame(rows, "conv bigint, turn bigint, role string, text string").select("conv", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    formatted = chat.format_chats(records, "conv", "turn", "record")
    read = {r.conv: r for r in formatted.select("conv", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    expected = sorted((i, role, text or "") for i, text in enumerate(tricky) for role in ("user", "assistant"))
    assert [(t.role, t.text) for t in read[1].turns] == [x[1:] for x in expected]
    assert read[1].loss == "".join(text for _, role, text in expected if role == "assistant")
    assert [(t.role, t.text) for t in read[2].turns] == [("", "x")] and len(read[3].turns) == 2


def test_layouts_give_the_same_turns(spark):
    records = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 7}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"prompt": "q", "completion": "a", "source": {"name": "s"}}',
        '{"instruction": "q", "input": "", "output": "a"}',
        '{"something": "else"}',
    ]  # made up, one for each layout
    rows = spark.createDataFrame([(r,) for r in records], "record string").select(chat.canonical_turns(F.parse_json("record")).alias("turns")).collect()
    assert [[tuple(t) for t in r.turns] for r in rows[:4]] == [[("user", "q"), ("assistant", "a")]] * 4
    assert rows[4].turns is None


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = np.floor(draw.normal(0, 200, (600, 8)))
    vectors[100:300] = vectors[0]  # a vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (700, [None] * 8), (800, [float("nan")] * 8), (900, [1.0])]
    table = spark.createDataFrame(rows, "id bigint, v array<double>")
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in nearest.top_k(table.where("id % 50 = 0"), table, "id", "v", 7).collect()}
    expected = {}
    for q in range(0, 600, 50):
        scores = sorted((-float(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores)}
    assert found == expected
    assert nearest.top_k(table.where("id < 0"), table, "id", "v").count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_equal_brute_force(spark, keep_first):
    texts = ["Shared\none", "two\n shared \nSHARED", "x\ty\nshared", "", None, "\n\n", "Ärger\nrare", "ärger\nrare"]
    rows = lines.without_shared_lines(documents(spark, texts), "text", "doc_id", 3, keep_first=keep_first)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows.collect()}
    first = "Shared\none" if keep_first else "one"
    assert got == {0: (first, 2, int(not keep_first)), 1: ("two", 3, 2), 2: ("x\ty", 2, 1), 3: ("", 1, 0), 4: ("", 1, 0), 5: ("\n\n", 3, 0), 6: ("Ärger\nrare", 2, 0), 7: ("ärger\nrare", 2, 0)}
    assert rows.columns == ["doc_id", "text", "ids", "a.b", "n_lines", "n_dropped"]
    assert lines.without_shared_lines(documents(spark, texts).limit(0), "text", "doc_id", 3).count() == 0


def test_token_counts_come_from_the_cache(spark, scratch):
    name, cache = path("byte_bpe_50k.json"), f"{scratch}/cache"
    library = Tokenizer.from_file(name)
    for texts in (ODD[:6], ODD):
        rows = token_counts.with_token_counts(documents(spark, texts), "text", name, cache, {"doc_id": F.col("doc_id"), "n_tokens": F.lit("clash")})
        assert {r.doc_id: r.n_tokens for r in rows.collect()} == {i: len(library.encode(t or "").ids) for i, t in enumerate(texts)}
    assert spark.read.parquet(cache).count() == len({t or "" for t in ODD})


def test_mix_meets_the_targets(spark):
    rows = [(i, "big" if i % 10 else "small", [None, "b", "c"][i % 3]) for i in range(6000)]
    table = spark.createDataFrame(rows, "id bigint, source string, mix string")
    labels = {"source": F.col("source"), "kind": F.col("mix")}
    mixed = mixing.mix(table, F.col("id"), F.lit(10), labels, power=0.5, part=0.2).select("mix.*").cache()
    sums = {r.source: r.w for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("w")).collect()}
    assert abs(sums["big"] / sums["small"] - 3) < 0.1 and abs(sum(sums.values()) - 12_000) < 200
    assert abs(mixed.where("kept").count() - 1200) < 150
    assert mixing.mix(table.limit(0), F.col("id"), F.lit(1), labels).count() == 0


def test_raking_goes_on_until_weights_settle(spark, monkeypatch):
    draw = np.random.default_rng(1)
    tokens = np.array([draw.dirichlet(np.ones(8)) * 0.01 + 0.99 * (np.arange(8) == i % 8) for i in range(12)]) * draw.lognormal(15, 1.5, (12, 1))
    goals = [np.sqrt(tokens.sum(i, keepdims=True)) for i in (1, 0)]
    weight = tokens / 2
    for _ in range(20_000):
        for i, goal in zip((1, 0), goals):
            weight = np.minimum(weight * goal / goal.sum() * tokens.sum() / 2 / weight.sum(i, keepdims=True), tokens)
    cells = spark.createDataFrame([(i, str(j) if j else None, float(tokens[i, j])) for i in range(12) for j in range(8)], "source int, lang string, tokens double")
    raked = lambda cells: {(r.source, int(r.lang or 0)): r.weight for r in mixing.rake(cells, {x: mixing.tempered(cells, x, 0.5) for x in ("source", "lang")}, 0.5).collect()}
    assert all(abs(w - weight[at]) < 0.01 * tokens[at] for at, w in raked(cells).items())
    even = cells.withColumn("tokens", F.lit(100.0) + F.col("source"))
    at_once = raked(even)
    monkeypatch.setattr(mixing, "ONE_TASK_CELLS", 0)
    assert raked(even) == pytest.approx(at_once, rel=0.001)


def test_mix_weighs_documents_by_their_tokens(spark, scratch):
    rows = [(i, t, "s", "xx") for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    assert {r.doc_id: r.tokens for r in queries.document_mix(spark, scratch).collect()} == {i: len(library.encode(t or "").ids) for i, t in enumerate(ODD)}


def test_near_duplicates_equal_brute_force(spark):
    base = words(400, 5)
    copies = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 20)]
    texts = [" ".join(base), *copies, " ".join(base), *[" ".join(words(200, s)) for s in range(10, 20)], None, "", None, " ".join(base[:150] + words(250, 6))]
    rows = documents(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(rows, "doc_id", "text").collect()}
    assert got == {i: 0 if i <= 21 else i for i in range(len(texts))}
    kept = near_duplicates.one_of_each(rows, "doc_id", "text")
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(22, len(texts))] and kept.columns == rows.columns
    assert near_duplicates.classes(rows.limit(0), "doc_id", "text").count() == 0


def test_different_texts_with_one_key_both_stay(spark):
    a, b, c = (" ".join(words(100, s)) for s in (1, 2, 3))
    rows = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (3, c), (3, b), (4, ""), (4, None)], "doc_id bigint, text string")
    kept = near_duplicates.one_of_each(rows, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, a), (2, b), (3, c), (4, ""), (4, "")])


def test_one_of_each_shuffles_whole_documents_once(spark):
    text = " ".join(words(60, 5))
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "b"), (3, None, "c"), (3, None, "c"), (3, "", "d"), (None, text, "e"), (None, text, "e")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, note string"), "doc_id", "text")
    assert sorted(r.note for r in kept.collect()) == ["a", "c", "d", "e", "e"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        again = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, note string"), "doc_id", "text")
        plan = again._jdf.queryExecution().explainString(again._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert sum("note#" in part for part in exchanges) == 1


def test_edited_copies_without_their_original_are_one_class(spark):
    draw, base, texts = random.Random(3), words(304, 7), []
    for i in range(1500):
        copy = list(base)
        for at in draw.sample(range(304), 4):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    found = near_duplicates.classes(documents(spark, texts), "doc_id", "text")
    assert found.select("class_id").distinct().count() == 1


def test_copies_that_differ_in_repeats_are_one_class(spark):
    texts = [" ".join(words(270, s) + words(26, s + 100) * n) for s in range(1, 31) for n in (2, 21)]
    found = near_duplicates.classes(documents(spark, texts), "doc_id", "text")
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i in range(60)}


def test_blocks_link_what_is_similar(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 1000)
    sets = {i: set(range(i * 10, i * 10 + 100)) for i in range(20)} | {i: set(range(i * 1000, i * 1000 + 100)) for i in range(20, 30)}
    name = lambda i: bytes([i]) * 16
    rows = spark.createDataFrame([(name(i), np.array(sorted(s), "<u4").tobytes()) for i, s in sets.items()], "node binary, shingles binary")
    member = rows.select(F.lit(1).alias("bucket"), "node", F.col("node").alias("root"))
    roots = near_duplicates.connected(near_duplicates.all_links(member, rows, 0.8).checkpoint())
    assert {(bytes(r.node), bytes(r.root)) for r in roots.collect()} == {(name(i), name(0)) for i in range(20)}


def test_words_seen_before_are_not_merged_again(monkeypatch):
    model, merged = bpe.Bpe(path("word_bpe_49k.json")), []
    merge = model.merge
    monkeypatch.setattr(model, "merge", lambda words: merged.extend(words) or merge(words))
    letters = "abcdefghijklmnopqrst"
    # Made-up words; a very long one stands between the others.
    text = " ".join(a + b + c + d for a in letters for b in letters for c in letters for d in letters[:15]) + " " + "ab" * 1000 + " end"
    first, _ = model.encode([text])
    again, _ = model.encode([text])
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    assert len(merged) == len(set(merged)) == 120_001
    assert first.tolist() == again.tolist() == library.encode(text, add_special_tokens=False).ids

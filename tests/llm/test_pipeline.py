"""The corpus pipeline's stages over small tables; all texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `row.x` int, mix string, n_lines string"


def made(n):
    draw = random.Random(1)
    text = lambda i: "\n".join(" ".join("".join(draw.choices("abcdefgh" if i % 2 else "nopqrstu", k=5)) for _ in range(9)) for _ in range(6))
    rows = [(i, text(i) + "\nFooter", ["xx", "yy"][i % 2], f"s{i % 3}", None, 1, "clash", "own") for i in range(n)]
    odd = [(n + i, t, None, None, 0, None, None, None) for i, t in enumerate([None, "", "123 !!", " \n"])]
    return rows + odd + [(n + 10 + i, rows[0][1], "xx", "s0", 1, 1, "", "own") for i in range(12)] if n else []


@pytest.mark.parametrize("n", [60, 0])
def test_stages_hand_on_whole_tables(spark, scratch, n):
    documents = spark.createDataFrame(made(n), SCHEMA)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents, scratch).write.parquet(f"{scratch}/{name}")
        columns, documents = documents.columns, spark.read.parquet(f"{scratch}/{name}")
        assert documents.columns == columns + ["ids"] * (name == "encode")
        kept.append({r.doc_id: r for r in documents.collect()})
    if n:
        language, lines, classes, mixed, encoded = kept
        assert {*language} == {*range(60), *range(70, 82)}
        # The copies of document 0 lose their lines to it; all others lose the footer only.
        assert {*lines} == {*classes} == {*range(60)} and "Footer" in lines[0].text and "Footer" not in lines[5].text
        assert 10 < len(mixed) < 50 and {*mixed} == {*encoded} and all(r.ids for r in encoded.values())
        assert all((r["row.x"], r.mix, r.n_lines) == (1, "clash", "own") for r in encoded.values())

"""Each stage of the corpus pipeline on small tables made up for the test, odd rows included."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, row string"


def words(draw, syllables, count):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return {
        name: [words(draw, syllables.split(), 60) for _ in range(60)]
        for name, syllables in (("low", "ka rit so nel um"), ("high", "zhe wop aq jii lox"))
    }


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def labels(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def left(stage, spark, docs, folder=""):
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


def test_language_stage(spark, texts):
    known = [(i, t, name) for name in texts for i, t in enumerate(texts[name])]
    odd = [(None, texts["low"][0], None), (1, texts["low"][1], None), (7, None, None), (8, "", "low"), (9, "12 ½", None), (900, "bcdfg hjkmp qrtvx " * 9, None)]
    found = left(corpus_pipeline.keep_known_languages, spark, table(spark, known + odd))
    assert found == sorted(((i, t) for i, t, _ in known + odd[:2]), key=str)
    none = table(spark, [(i, t, None) for i, t, _ in known + odd])
    assert len(left(corpus_pipeline.keep_known_languages, spark, none)) == len(known) + 3
    assert left(corpus_pipeline.keep_known_languages, spark, none.limit(0)) == []


def test_toxicity_stage(spark, texts, tmp_path):
    rows = [(i, t + (" grumbloz" if i % 3 == 0 else ""), "x") for i, t in enumerate(texts["low"] * 4)]
    odd = [(None, "kaso rit grumbloz", "x"), (None, None, "x"), (1, texts["high"][0], "x"), (1, texts["high"][0], "x")]
    docs = table(spark, rows + odd)
    marked = labels(spark, tmp_path / "some", [(i, 1, int(i % 3 == 0)) for i in range(200)])
    found = left(corpus_pipeline.drop_toxic, spark, docs, marked)
    assert found == sorted(((i, t) for i, t, _ in rows + odd if "grumbloz" not in (t or "")), key=str)
    assert left(corpus_pipeline.drop_toxic, spark, docs.limit(0), marked) == []
    unmarked = labels(spark, tmp_path / "none", [])
    assert len(left(corpus_pipeline.drop_toxic, spark, docs, unmarked)) == len(rows) + len(odd)


def test_near_duplicate_stage(spark, texts):
    a, b, c, d, *_ = texts["low"]
    rows = [(5, a), (3, a + " end"), (3, b), (3, b), (4, c), (None, c), (None, d), (None, d), (6, None), (6, ""), (6, None)]
    found = left(corpus_pipeline.drop_near_duplicates, spark, table(spark, [(*r, "x") for r in rows]))
    assert found == sorted([(3, a + " end"), (3, b), (4, c), (None, d), (6, None), (6, ""), (6, None)], key=str)
    assert left(corpus_pipeline.drop_near_duplicates, spark, table(spark, rows[:0] or [(1, "x", "x")]).limit(0)) == []


def test_packing_stage(spark, texts):
    rows = [(1, texts["low"][0], "x"), (1, texts["low"][0], "x"), (None, None, "x"), (2, "", "x")]
    pieces = corpus_pipeline.pack(spark, table(spark, rows), "").collect()
    assert sorted((p.doc_id is None, p.doc_id, p.start) for p in pieces) == [(False, 1, 0), (False, 1, 0), (False, 2, 0), (True, None, 0)]
    ends = sorted((p.offset, p.length) for p in pieces)
    assert ends[0][0] == 0 and all(x + n == y for (x, n), (y, _) in zip(ends, ends[1:]))
    assert corpus_pipeline.pack(spark, table(spark, rows).limit(0), "").collect() == []


def test_all_stages_in_turn(spark, texts, tmp_path):
    rows = [(i, t, name) for n, name in enumerate(texts) for i, t in enumerate(texts[name] * 2, 1000 * n)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, labels(spark, tmp_path, [(0, 1, 0), (1, 1, 0)]))
    assert sorted({r.doc_id for r in packed.collect()}) == [*range(60), *range(1000, 1060)]

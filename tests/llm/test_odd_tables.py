"""Every operator and pipeline stage on null, empty, repeated and very long rows,
on columns that clash with the operators' own, and on empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DRAW = random.Random(9)
WORDS = {"en": "the cat and this thing were there with them house water".split(),
         "de": "der hund und diese sache sind nicht für mich schön wasser".split()}
CLASHING = ["seed", "mask", "words", "tokens", "score", "lang_pred", "component_id", "n_shingles", "secrets", "part", "node", "at", "size", "value"]


def said(lang, n):
    return " ".join(DRAW.choice(WORDS[lang]) + str(DRAW.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents; the secret is no real one.
    passage = said("en", 40)
    rows = [(k, said("en" if k % 2 else "de", 60), "en" if k % 2 else "de") for k in range(40)]
    rows += [(100, rows[1][1], "en"), (101, said("en", 30) + " " + passage, "en"), (102, said("en", 30) + ' password = "not-a-real-one"', "en"),
             (103, said("de", 60_000), "de"), (104, None, "en"), (105, "", None), (106, "12 !", "de"), (107, "\x00  ", None),
             (3, rows[3][1], "en"), (None, said("en", 50), "en")]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return made.withColumns({"source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long"), **{c: F.lit("kept") for c in CLASHING}}), passage


def test_stages_drop_only_what_they_should(spark, docs, tmp_path):
    given, passage = docs
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, given, str(tmp_path))
        result.write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == given.columns
            assert {r[0] for r in kept.select(CLASHING[0]).distinct().collect()} == {"kept"}
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
        if name == "secret redaction":
            assert "not-a-real-one" not in kept.where("doc_id = 102").first().text
        given = kept
    known = {*range(40), 100, 101, 102, 103, None}
    assert left == [known, known - {100}, known - {100, 101}, known - {100, 101}, known - {100, 101}]


def test_stages_on_an_empty_table(spark, docs, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs[0].limit(0), str(tmp_path)).collect() == []

"""Readers and writers round-trip their data exactly."""

import os

from pyspark.sql import functions as F
from spamsift.sources import documents, training


def test_training_csv_quarantines_damaged_records(spark, tmp_path):
    # Made-up labelled posts; the last record has an unclosed quote.
    header = ("user_id,tweet_id,tweet,tweet_created_at,user_created_at,collected_at,num_following,"
              "num_followers,num_tweets,screen_name_length,description_length\n")
    body = ('1,10,"a, b",t,u,c,5,6,7,8,9\n'
            '2,11,"say ""hi""\nnext line",t,u,c,,6,7,8,9\n'
            '3,12,"",t,u,c,1,2,3,4,5\n'
            '4,13,,n/a,u,c,1,2,3,4,5\n'
            '"5,14,"broken,t\n')
    (tmp_path / "polluters.csv").write_text(header + body)
    rows, bad = training.read_training(spark, {str(tmp_path / "polluters.csv"): 1})
    got = {r.tweet_id: r for r in rows.collect()}
    assert set(got) == {"10", "11", "12", "13"}
    assert got["10"].tweet == "a, b" and got["11"].tweet == 'say "hi"\nnext line'
    assert got["11"].num_following is None and got["12"].tweet == "" and got["13"].tweet is None
    assert all(r.label == 1 for r in got.values())
    assert training.quarantine(bad, str(tmp_path / "quarantine")) == 1


def test_profiles_tsv_reads_by_position(spark, tmp_path):
    (tmp_path / "p.tsv").write_text("1\ta\tb\t1\t2\t3\t4\t5\n2\ta\tb\t\t2\t3\t4\t5\n")
    df = training.read_profiles(spark, {str(tmp_path / "p.tsv"): 0})
    assert df.count() == 2 and df.dropna().count() == 1
    assert df.filter("user_id = '2'").first().num_following is None


def test_seed_link_document_roundtrip(spark, tmp_path):
    rows = [(["a", "b"], ["A", "B"]), (["b", "a"], ["B", "A"]), ([], []), (None, None)]
    df = spark.createDataFrame(rows, "url ARRAY<STRING>, expanded_url ARRAY<STRING>")
    documents.write_seed_links(df.repartition(2), str(tmp_path / "seeds"))
    back = documents.read_seed_links(spark, str(tmp_path / "seeds"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    documents.write_document(df, str(tmp_path / "array"))
    back = documents.read_document(spark, str(tmp_path / "array"), documents.LINK_SET_DDL)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert spark.read.text(str(tmp_path / "array")).filter("value LIKE '[%'").count() == 1


def test_url_log_append_and_overwrite(spark, tmp_path):
    path = str(tmp_path / "log")
    first = spark.createDataFrame([("http://a",), ("http://a",)], "url STRING")
    documents.write_url_log(first, path, mode="append")
    documents.write_url_log(first, path, mode="append")
    assert documents.read_url_log(spark, path).count() == 4
    documents.write_url_log(spark.createDataFrame([("http://b",)], "url STRING"), path, mode="overwrite")
    assert [r.link for r in documents.read_url_log(spark, path).collect()] == ["http://b"]


def test_url_log_keeps_a_url_with_line_breaks_in_one_row(spark, tmp_path):
    # Made-up links, as found in pages that break an attribute over lines.
    links = spark.createDataFrame([("http://a.example/x\ny",), ("http://b.example/\r\n",), ("http://c.example/",)], "url STRING")
    documents.write_url_log(links, str(tmp_path / "log"))
    assert sorted(r.link for r in documents.read_url_log(spark, str(tmp_path / "log")).collect()) == [
        "http://a.example/x\ny", "http://b.example/\r\n", "http://c.example/"]

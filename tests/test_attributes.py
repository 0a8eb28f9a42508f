"""Attribute-table semantics on hand-built posts (all values made up)."""

import datetime as dt

from pyspark.sql import functions as F

from spamsift.operators.attributes import daily_attributes, extended_attributes
from spamsift.schemas import WIRE_POST_DDL

RUN = "2026-03-16T12:00:00Z"


def post(pid, text="hello  world ", verified=False, retweet=None, urls=(), hashtags=(), friends=900,
         followers=10, created="Mon Mar 02 05:41:11 +0000 2026", day="2026/03/02", user="u1",
         entities=True):
    ent = None
    if entities:
        ent = {"urls": [{"url": u, "expanded_url": u + "/x"} for u in urls],
               "user_mentions": [], "hashtags": [{"text": h} for h in hashtags], "media": None}
    return {
        "id_str": pid, "created_at": created, "source": None, "favorited": False, "retweet_count": 0,
        "retweeted": False, "in_reply_to_screen_name": None,
        "retweeted_status": None if retweet is None else {"text": retweet, "user": None, "retweet_count": 1},
        "entities": ent, "text": text,
        "user": {"id_str": user, "screen_name": "s", "name": "n", "created_at": "c", "url": None,
                 "friends_count": friends, "followers_count": followers, "statuses_count": 5,
                 "verified": verified, "utc_offset": None, "time_zone": None, "description": None,
                 "favourites_count": None, "listed_count": None, "withheld_in_countries": None,
                 "withheld_scope": None, "entities": None},
        "favorite_count": 1, "scopes": None, "withheld_in_countries": None, "withheld_scope": None,
        "today_date": day,
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, WIRE_POST_DDL + ", today_date STRING")


def test_eligibility(spark):
    rows = [post("1", verified=False), post("2", verified=True, user="u2"),
            post("3", verified=None, user="u3"), post("4", retweet="rt", user="u4")]
    out = daily_attributes(frame(spark, rows), RUN).collect()
    assert [r.tweet_id for r in out] == ["1"]


def test_repeats_collapse_to_earliest(spark):
    rows = [post("30", urls=["a", "b"], created="Mon Mar 02 05:41:13 +0000 2026"),
            post("20", urls=["a", "b"], created="Mon Mar 02 05:41:12 +0000 2026"),
            post("100000000000000000000", urls=["a", "b"], created="bad time")]
    out = daily_attributes(frame(spark, rows), RUN).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.tweet_id, r.num_copies, r.num_urls, r.num_hashtags, r.num_words) == ("20", 3, 2, 0, 2)
    assert (r.num_following, r.num_followers) == (900, 10)
    assert r.day == dt.date(2026, 3, 2) and r.created_ts == dt.datetime(2026, 3, 16, 12, 0)
    c = daily_attributes(frame(spark, rows), RUN, compat=True).collect()[0]
    assert (c.num_urls, c.num_hashtags, c.num_words, c.num_following, c.num_followers) == (3, 3, 4, 10, 900)


def test_numeric_id_order_and_days(spark):
    rows = [post("9", day="2026/3/2"), post("10", day="2026/03/02"), post("11", day="2026/03/03")]
    out = sorted((r.day.isoformat(), r.tweet_id, r.num_copies)
                 for r in daily_attributes(frame(spark, rows), RUN).collect())
    assert out == [("2026-03-02", "9", 2), ("2026-03-03", "11", 1)]


def test_missing_entities_count_zero(spark):
    rows = [post("1", entities=False)]
    r = daily_attributes(frame(spark, rows), RUN).collect()[0]
    assert (r.num_urls, r.num_mentions, r.num_hashtags, r.tweeted_urls) == (0, 0, 0, None)
    c = daily_attributes(frame(spark, rows), RUN, compat=True).collect()[0]
    assert (c.num_urls, c.num_mentions, c.num_hashtags) == (0, 0, 0)


def test_extended_withheld_flags(spark):
    a = post("1")
    a["withheld_in_countries"] = ["DE", "XX"]
    b = post("2")
    b["user"]["withheld_in_countries"] = "FR, XY"
    c = post("3")
    out = {r.id_str: (r.withheld_everywhere, r.withheld_dmca)
           for r in extended_attributes(frame(spark, [a, b, c, c])).collect()}
    assert out == {"1": (True, False), "2": (False, True), "3": (False, False)}
    assert extended_attributes(frame(spark, [c, c])).count() == 1


def test_text_kept_exactly(spark):
    text = "Café \U0001F600​  TAB\tEND "
    r = daily_attributes(frame(spark, [post("1", text=text)]), RUN).collect()[0]
    assert r.tweet == text and r.num_words == 4
    assert daily_attributes(frame(spark, [post("1", text=text)]), RUN).filter(
        F.col("tweet") == text).count() == 1


def test_stamp_run_adds_time_and_day(spark):
    from spamsift.operators.attributes import stamp_run

    r = stamp_run(spark.range(1), "2026-03-05T23:30:00Z").first()
    assert r.created_ts == dt.datetime(2026, 3, 5, 23, 30) and r.run_day == "2026/03/05"


def test_rewriting_a_day_keeps_the_other_days(spark, tmp_path):
    from spamsift.plans.batch import read_attributes, write_attributes

    out = str(tmp_path / "attributes")
    rows = [post("1", day="2026/03/02"), post("2", day="2026/03/03", user="u2")]
    write_attributes(daily_attributes(frame(spark, rows), RUN), out)
    later = "2026-03-17T12:00:00Z"
    write_attributes(daily_attributes(frame(spark, rows), later, days=["2026-03-03"]), out)
    got = {(r.day.isoformat(), r.tweet_id, r.created_ts.day) for r in read_attributes(spark, out).collect()}
    assert got == {("2026-03-02", "1", 16), ("2026-03-03", "2", 17)}

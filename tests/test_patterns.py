"""The general pattern matcher: against the dedicated jobs on the data folders,
and on a small hand-made sequence for strictness, quantifiers, skips and time-outs."""

import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidewater.operators.patterns import Pattern, match_pattern
from tidewater.plans import logs


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_error_bursts_by_pattern(spark, root):
    ev = logs.log_ingest(spark, root).where(F.col("user").isNotNull())
    pat = Pattern.begin("errors", F.upper("event_type") == "ERROR").times(3, None).consecutive()
    order = ["event_time", "topic", "kpartition", "koffset"]
    ev = ev.withColumn("rid", F.concat_ws("/", "topic", "kpartition", "koffset"))
    m = match_pattern(ev, ["user"], order, "rid", "event_time", pat).where(F.col("kind") == "match")
    got = m.select("user", F.col("errors_ts")[0].alias("start_time"), F.element_at("errors_ts", -1).alias("end_time"),
                   F.size("errors_ids").cast("long").alias("n_errors"))
    assert_same(got, logs.log_error_bursts(spark, root).toPandas())


def _seq(spark, letters):
    # A made-up event sequence: one key, one letter per second.
    t0 = datetime.datetime(2026, 1, 1)
    rows = [(1, i, t0 + datetime.timedelta(seconds=i), c) for i, c in enumerate(letters)]
    return spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz, name string")


def _matches(spark, letters, pattern, timeouts=False):
    df = _seq(spark, letters)
    out = match_pattern(df, ["k"], ["ts", "id"], "id", "ts", pattern, timeouts)
    cols = [c for c in out.columns if c.endswith("_ids")]
    return sorted((r["kind"], tuple(tuple(r[c]) for c in cols)) for r in out.collect())


def test_single_stage_like(spark):
    pat = Pattern.begin("A", F.col("name").like("%a%"))
    assert _matches(spark, ["a"], pat) == [("match", ((0,),))]


def test_strict_next_and_relaxed(spark):
    strict = Pattern.begin("a", F.col("name") == "a").next("b", F.col("name") == "b")
    relaxed = Pattern.begin("a", F.col("name") == "a").followed_by("b", F.col("name") == "b")
    letters = ["a", "c", "b", "a", "b"]
    assert _matches(spark, letters, strict) == [("match", ((3,), (4,)))]
    assert _matches(spark, letters, relaxed) == [("match", ((0,), (2,))), ("match", ((3,), (4,)))]


def test_quantifier_and_skips(spark):
    letters = ["a", "a", "a", "b", "a", "b"]
    greedy = Pattern.begin("a", F.col("name") == "a").times(2, None).followed_by("b", F.col("name") == "b")
    assert _matches(spark, letters, greedy) == [("match", ((0, 1, 2), (3,)))]
    keep = (Pattern.begin("a", F.col("name") == "a").followed_by("b", F.col("name") == "b")
                   .after_match("no_skip"))
    assert _matches(spark, letters, keep) == [("match", ((0,), (3,))), ("match", ((1,), (3,))),
                                               ("match", ((2,), (3,))), ("match", ((4,), (5,)))]


def test_open_ended_last_stage(spark):
    pat = Pattern.begin("a", F.col("name") == "a").followed_by("b", F.col("name") == "b").one_or_more()
    assert _matches(spark, "abab", pat) == [("match", ((0,), (1,))), ("match", ((2,), (3,)))]
    assert _matches(spark, "abcb", pat) == [("match", ((0,), (1, 3)))]
    assert _matches(spark, "abab", pat.after_match("no_skip")) == [("match", ((0,), (1, 3))), ("match", ((2,), (3,)))]
    short = Pattern.begin("a", F.col("name") == "a").followed_by("b", F.col("name") == "b").one_or_more().within(2_000_000)
    assert _matches(spark, "abcbb", short, timeouts=True) == [("match", ((0,), (1,)))]


def test_within_reports_timeouts(spark):
    pat = (Pattern.begin("a", F.col("name") == "a").followed_by("b", F.col("name") == "b")
                  .within(2_000_000).after_match("no_skip"))
    got = _matches(spark, ["a", "c", "c", "c", "a", "b", "a"], pat, timeouts=True)
    assert got == [("match", ((4,), (5,))), ("open", ((6,), ())), ("timeout", ((0,), ()))]


def test_event_that_fits_two_stages_is_tried_in_both(spark):
    # "ab" stands for an event that is both.
    a, b = F.col("name").contains("a"), F.col("name").contains("b")
    pat = Pattern.begin("a", a).one_or_more().followed_by("b", b)
    assert _matches(spark, ["a", "ab"], pat) == [("match", ((0,), (1,)))]
    three = Pattern.begin("a", a).one_or_more().next("b", b).next("c", F.col("name") == "c")
    assert _matches(spark, ["a", "ab", "ab", "c"], three) == [("match", ((0, 1), (2,), (3,)))]


def test_condition_on_earlier_events(spark):
    rising = (Pattern.begin("up", F.lit(True)).times(3, None).consecutive().given(lambda last, name: name > last)
              .remembering(F.col("name"), "", lambda last, name: name))
    assert _matches(spark, list("abcbcba"), rising) == [("match", ((0, 1, 2),))]

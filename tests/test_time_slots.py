"""Jobs that cut time into slots, on events right at the edges of slots and windows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewater.plans.logs import error_timeouts
from tidewater.plans.payments import hop_windows

START = datetime(2026, 3, 2)


def test_error_timeouts_at_the_edges_of_slots(spark):
    minutes = {  # user: time of the error, times of recoveries, whether the error times out
        "same instant": (1, [1], True), "same slot": (1, [4], False), "earlier": (4, [1], True),
        "five minutes": (1, [6], False), "too late": (1, [6.5], True), "slot after next": (4.9, [10], True),
        "first of two": (3, [6, 9], False), "none": (1, [], True), "edge": (5, [10], False)}
    rows = [(u, START + timedelta(minutes=m), kind) for u, (e, infos, _) in minutes.items()
            for m, kind in [(e, "error"), *((i, "Info") for i in infos)]]
    events = spark.createDataFrame(rows, "user string, event_time timestamp_ntz, event_type string").withColumns(
        {"topic": F.lit("t"), "kpartition": F.lit(0), "koffset": F.monotonically_increasing_id()})
    assert {r.user for r in error_timeouts(events).collect()} == {u for u, (_, _, late) in minutes.items() if late}


def test_hop_windows_come_from_quarters_not_from_copies(spark):
    at = [0, 14, 15, 59, 60, 200]
    t = spark.createDataFrame([(i, 1, START + timedelta(minutes=m), i - 1.25) for i, m in enumerate(at)],
                              "txn_id long, account_id long, ts timestamp_ntz, amount double")
    out = hop_windows(t)
    assert "Expand" not in out._jdf.queryExecution().toString()
    expected = {}
    for s in range(-45, 240, 15):
        inside = [i - 1.25 for i, m in enumerate(at) if s <= m < s + 60]
        if inside:
            expected[START + timedelta(minutes=s)] = (len(inside), sum(inside), max(inside))
    assert {r.window_start: (r.n_txns, r.total_amount, r.max_amount) for r in out.collect()} == expected
    assert all(r.window_end - r.window_start == timedelta(hours=1) for r in out.collect())

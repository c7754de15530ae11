"""Enrichment from a service that hangs, fails or doesn't know a key."""

import time

from tidewater.operators.enrich import async_enrich


def test_hanging_call_does_not_hold_the_task(spark):
    def client():
        def fetch(key):  # a made-up service
            if key == 2:
                time.sleep(30)
            if key == 3:
                raise ValueError(key)
            return {"name": "first"} if key == 1 else None
        return fetch

    rows = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "k long").coalesce(1)
    began = time.time()
    got = {r["k"]: (r["name"], r["lookup_status"])
           for r in async_enrich(rows, "k", client, {"name": "string"}, timeout_s=0.5).collect()}
    assert time.time() - began < 25
    assert got == {1: ("first", "ok"), 2: (None, "timeout"), 3: (None, "error"), 4: (None, "not_found"), None: (None, "no_key")}


def test_each_key_is_asked_for_once(spark, tmp_path):
    def client():
        def fetch(key):  # a made-up service that notes its calls
            (tmp_path / f"{key}-{time.time_ns()}").touch()
            return {"name": str(key)}
        return fetch

    rows = spark.range(0, 400, 1, 8).selectExpr("id % 5 k", "id")
    got = async_enrich(rows, "k", client, {"name": "string"}).collect()
    assert len(got) == 400 and all(r["name"] == str(r["k"]) and r["lookup_status"] == "ok" for r in got)
    assert len(list(tmp_path.iterdir())) == 5

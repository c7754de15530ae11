"""Lines and records at the edge of their formats. All rows are made up for the tests."""

from tidewater.sources.messages import decode_log_records
from tidewater.sources.weblog import parse_access_log

GOOD = '{"timestamp": "2026-03-02T10:00:00Z", "user": "u", "event": {"type": "INFO", "message": "m"}}'
LINE = '1.2.3.4 - - [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent"'


def test_log_record_holds_one_object_and_nothing_else(spark):
    cases = {GOOD: None, f" {GOOD}\n": None, GOOD + " x": "not_json", GOOD + GOOD: "not_json", f"{GOOD},{GOOD}": "not_json", GOOD + "]": "not_json",
             GOOD + "] [" + GOOD: "not_json", GOOD + "}": "not_json", GOOD.replace("00Z", "00Z\\n"): "bad_timestamp", f"[{GOOD}]": "not_json",
             GOOD.replace('"user": "u"', '"user": "t", "user": "u"'): None, GOOD.replace('"m"', '[{"a": 1}]'): None}
    rows = [("t", 0, i, None, text.encode(), None) for i, text in enumerate(cases)]
    records = spark.createDataFrame(rows, "topic string, kpartition int, koffset long, msg_key binary, msg_value binary, kafka_ts timestamp_ntz")
    found = {r.koffset: r.reason for r in decode_log_records(records).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_access_log_line_parses_in_full_or_not_at_all(spark):
    lines = [LINE, LINE + "\n", LINE + "\r", LINE.replace("GET /a HTTP/1.1", "- - -").replace("1.2.3.4", "-")]
    frame = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "log_file string, line_no long, line string")
    found = {r.line_no: r for r in parse_access_log(frame).collect()}
    assert [found[i].parsed for i in range(4)] == [True, False, False, True]
    assert found[3].ip is found[3].method is found[3].path is found[3].protocol is None and found[0].path == "/a"

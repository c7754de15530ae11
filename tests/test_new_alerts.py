"""Pattern alerts and search terms against plain loops, on the smallest data folder and on the one with odd rows."""

import datetime
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import duckdb
import pytest

from tidewater.plans import cars, payments, weblogs

HOUR = datetime.timedelta(hours=1)


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def groups(root, sql):
    out = defaultdict(list)
    for key, *row in duckdb.connect().execute(sql.replace("{root}", root)).fetchall():
        out[key].append(row)
    return out


def test_split_payments(spark, root):
    expected = []
    for account, rows in groups(root, "SELECT DISTINCT account_id, ts, txn_id, CAST(round(amount * 100) AS BIGINT) FROM '{root}/card_txns.parquet' ORDER BY 1, 2, 3").items():
        rows, i = [r for r in rows if 0 < r[2] <= 50_000], 0
        while i < len(rows):
            total, j = 0, i
            while j < len(rows) and rows[j][0] - rows[i][0] < HOUR and total <= 50_000:
                total, j = total + rows[j][2], j + 1
            if total > 50_000:
                expected.append((account, rows[i][1], rows[j - 1][1], rows[i][0], rows[j - 1][0], j - i, total / 100))
                i = j
            else:
                i += 1
    assert sorted(map(tuple, payments.split_payment_alerts(spark, root).collect())) == sorted(expected)
    assert expected or "odd" not in root


def test_stop_and_go(spark, root):
    expected = []
    for car, rows in groups(root, "SELECT DISTINCT car_id, ts, speed_kmh FROM '{root}/car_telemetry.parquet' WHERE speed_kmh IS NOT NULL ORDER BY 1, 2").items():
        kinds = "".join("s" if speed < 5 else "m" for _, speed in rows)
        i = 0
        while i < len(rows):
            m = re.compile("s+m+s+m+s+m").match(kinds, i) if kinds[i] == "s" and (i == 0 or kinds[i - 1] == "m") else None
            if m and rows[m.end() - 1][0] - rows[i][0] <= datetime.timedelta(minutes=10):
                expected.append((car, rows[i][0], rows[m.end() - 1][0], m.end() - i))
                i = m.end()
            else:
                i += 1
    assert sorted(map(tuple, cars.stop_and_go_alerts(spark, root).collect())) == sorted(expected)


def test_search_terms(spark, root):
    seen = defaultdict(list)
    for row in weblogs.access_log_parse(spark, root).select("ip", "path").collect():
        for parameter in row["path"].partition("?")[2].split("&"):
            if parameter.startswith("q=") and not re.search("%(?![0-9A-Fa-f]{2})", parameter):
                try:
                    term = unquote_to_bytes(parameter[2:].replace("+", " ")).decode().lower().strip()
                except UnicodeDecodeError:
                    continue
                if term:
                    seen[term].append(row["ip"])
    expected = sorted((term, len(ips), len(set(ips) - {None})) for term, ips in seen.items())
    assert sorted(map(tuple, weblogs.search_terms(spark, root).collect())) == expected
    assert expected


def test_form_decoding(spark):
    from pyspark.sql import functions as F
    values = ["", "a+b%2Bc", "%C3%a9t%C3%A9", "100%", "%4", "%zz", "%C3", "%00", "%25%32%35", "é%20中", "+"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", weblogs.form_decoded(F.col("v"))).collect()
    assert dict(map(tuple, rows)) == dict(zip(values, ["", "a b+c", "été", None, None, None, None, "\x00", "%25", "é 中", " "]))


def test_refund_allocation(spark, root):
    open_charges, expected = defaultdict(list), []
    sql = "SELECT DISTINCT account_id, ts, txn_id, upper(trim(currency)), CAST(round(amount * 100) AS BIGINT) FROM '{root}/card_txns.parquet' ORDER BY 1, 2, 3"
    for account, rows in groups(root, sql).items():
        for _, txn, currency, cents in rows:
            queue = open_charges[account, currency]
            if cents > 0:
                queue.append([txn, cents])
            left = -cents
            while left > 0 and queue:
                part = min(left, queue[0][1])
                expected.append((txn, queue[0][0], account, currency, part / 100))
                left, queue[0][1] = left - part, queue[0][1] - part
                if not queue[0][1]:
                    queue.pop(0)
            if left > 0:
                expected.append((txn, None, account, currency, left / 100))
    assert sorted(map(tuple, payments.refund_allocation(spark, root).collect()), key=repr) == sorted(expected, key=repr)
    assert {r[1] is None for r in expected} == {True, False}

"""Web server log jobs: parsing with quarantine, page report, daily visitors, sessions.

One crawler address produces a large share of all lines; sessionization uses
the chunked per-key scans so that address is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import MICROS_PER_MINUTE, add_micros, epoch_micros
from tidewater.operators.scan import neighbour, running_aggregate
from tidewater.sources.tables import read_table
from tidewater.sources.weblog import page_of, parsed_requests, unparsed_lines


def _lines(spark, root):
    return read_table(spark, root, "access_log", ["log_file", "line_no", "line"])


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows of the lines that parse in full."""
    return parsed_requests(_lines(spark, root))


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that do not parse, with their file and line number."""
    return unparsed_lines(_lines(spark, root))


def write_access_log(spark: SparkSession, root: str, path: str) -> None:
    """Write parsed requests partitioned by UTC date, and the quarantined lines beside them."""
    rows = access_log_parse(spark, root).withColumn("request_date", F.to_date("request_ts"))
    (rows.hint("rebalance", "request_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("request_date").parquet(f"{path}/requests"))
    access_log_quarantine(spark, root).write.mode("overwrite").parquet(f"{path}/quarantine")


_PARSE_SQL = r"""
x AS (SELECT log_file, line_no, regexp_extract(line,
        '^(\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$',
        ['ip','ident','usr','dd','mon','yyyy','hh','mi','ss','zone','method','path','protocol','status','bytes','ref','agent']) AS g
      FROM access_log),
m AS (SELECT *, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g.mon) AS mo FROM x
      WHERE g.ip <> ''),
p AS (SELECT log_file, line_no, g.ip AS ip, NULLIF(g.usr, '-') AS "user",
             TRY_CAST(printf('%s-%02d-%s %s:%s:%s', g.yyyy, mo, g.dd, g.hh, g.mi, g.ss) AS TIMESTAMP)
               - (CASE WHEN substr(g.zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(g.zone, 2, 2) AS INTEGER) * 60 + CAST(substr(g.zone, 4, 2) AS INTEGER)) * INTERVAL 1 MINUTE
               AS request_ts,
             g.method AS method, g.path AS path, g.protocol AS protocol, CAST(g.status AS INTEGER) AS status,
             CAST(NULLIF(g.bytes, '-') AS BIGINT) AS bytes, NULLIF(g.ref, '-') AS referrer, NULLIF(g.agent, '-') AS agent
      FROM m WHERE mo IS NOT NULL AND mo > 0),
r AS (SELECT * FROM p WHERE request_ts IS NOT NULL)
"""

ACCESS_LOG_PARSE_SQL = "WITH " + _PARSE_SQL + "SELECT * FROM r"


def page_report(spark: SparkSession, root: str) -> DataFrame:
    """Per page: requests, distinct visitor addresses, server errors, bytes served."""
    req = access_log_parse(spark, root)
    return req.groupBy(page_of().alias("page")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("ip").alias("n_visitors"),
        F.sum(F.when(F.col("status") >= 500, 1).otherwise(0)).cast("long").alias("n_server_errors"),
        F.sum("bytes").alias("bytes_total"))


PAGE_REPORT_SQL = "WITH " + _PARSE_SQL + """
SELECT split_part(path, '?', 1) AS page, COUNT(*) AS n_requests, COUNT(DISTINCT ip) AS n_visitors,
       SUM(CASE WHEN status >= 500 THEN 1 ELSE 0 END) AS n_server_errors, CAST(SUM(bytes) AS BIGINT) AS bytes_total
FROM r GROUP BY 1
"""


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitor addresses per UTC day (HyperLogLog++, 0.5% relative error)."""
    req = access_log_parse(spark, root)
    return req.groupBy(F.to_date("request_ts").alias("day")).agg(
        F.approx_count_distinct("ip", 0.005).alias("n_visitors_approx"))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per visitor address with a thirty-minute inactivity gap."""
    req = access_log_parse(spark, root).select("ip", "request_ts", "log_file", "line_no", "path")
    order = ["request_ts", "log_file", "line_no"]
    prev = neighbour(req, ["ip"], order, ["request_ts"], "previous")
    start = (F.col("prev_request_ts").isNull()
             | (epoch_micros("request_ts") - epoch_micros("prev_request_ts") > 30 * MICROS_PER_MINUTE))
    sid = running_aggregate(prev.withColumn("_start", start.cast("long")), ["ip"], order,
                            {"_session": ("sum", F.col("_start"))}, stats_from=req)
    out = sid.groupBy("ip", "_session").agg(
        F.min("request_ts").alias("session_start"), F.max("request_ts").alias("_last"),
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct(page_of()).alias("n_pages"))
    return out.select("ip", "session_start", add_micros("_last", 30 * MICROS_PER_MINUTE).alias("session_end"),
                      "n_requests", "n_pages")


VISITOR_SESSIONS_SQL = "WITH " + _PARSE_SQL + """,
s AS (SELECT *, CASE WHEN lag(request_ts) OVER w IS NULL OR request_ts - lag(request_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st FROM r WINDOW w AS (PARTITION BY ip ORDER BY request_ts, log_file, line_no)),
k AS (SELECT *, SUM(st) OVER (PARTITION BY ip ORDER BY request_ts, log_file, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT ip, MIN(request_ts) AS session_start, MAX(request_ts) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS n_requests, COUNT(DISTINCT split_part(path, '?', 1)) AS n_pages FROM k GROUP BY ip, sid
"""


def form_decoded(value: Column) -> Column:
    """Text of a form-encoded value: + is a space, %hh a byte of UTF-8. Null if an escape is broken or the bytes are no UTF-8."""
    pieces = F.split(F.translate(value, "+", " "), "%")
    as_hex = lambda text: F.hex(F.encode(text, "UTF-8"))
    escaped = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.concat(F.substring(p, 1, 2), as_hex(F.substring(p, 3, 1 << 30))))
    whole = F.when(~value.rlike("%(?![0-9A-Fa-f]{2})"), F.unhex(F.concat(as_hex(pieces[0]), F.array_join(escaped, ""))))
    return F.try_validate_utf8(whole.cast("string"))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """What visitors search for: searches and visitors per term, from the parameters named q."""
    query = F.regexp_extract("path", r"(?s)^[^?]*\?(.*)$", 1)
    asked = access_log_parse(spark, root).where(F.col("path").contains("?")).select("ip", F.explode(F.split(query, "&")).alias("parameter"))
    terms = asked.where(F.col("parameter").startswith("q=")).select("ip", form_decoded(F.expr("substring(parameter, 3)")).alias("text"))
    terms = terms.select("ip", F.regexp_replace(F.lower("text"), r"(?U)^\s+|\s+$", "").alias("term")).where(F.col("term") != "")
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_searches"), F.count_distinct("ip").alias("n_visitors"))

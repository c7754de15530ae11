"""Parsing web server access-log lines (combined log format) into typed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ip ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path protocol" status bytes "referrer" "agent"
COMBINED_LOG = (r'^(\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
                r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"\z')

# English three-letter month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _dash_null(col):
    return F.when(col == "-", F.lit(None)).otherwise(col)


def _request_ts(p) -> "F.Column":
    """UTC ``timestamp_ntz`` from the 19 groups ``p`` (null for an unknown month or impossible date)."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), p[4])
    local = F.concat_ws("", p[5], F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), p[3], F.lit(" "),
                        p[6], F.lit(":"), p[7], F.lit(":"), p[8]).try_cast("timestamp_ntz")
    offset = F.when(p[9] == "-", -1).otherwise(1) * (p[10].try_cast("int") * 60 + p[11].try_cast("int"))
    return F.when(month > 0, F.timestamp_add("MINUTE", -offset, local))


def _groups(line) -> "F.Column":
    """The 19 groups of a matching line as one array, from a single regex pass.

    The groups are joined with NUL by one replacement and split again; a line
    whose fields hold NUL themselves falls back to extracting groups one by one.
    Binding the split to a lambda variable keeps it evaluated once.
    """
    joined = F.regexp_replace(line, COMBINED_LOG, "\u0000".join(f"${i}" for i in range(1, 20)))
    one_by_one = F.array(*[F.regexp_extract(line, COMBINED_LOG, i) for i in range(1, 20)])
    return F.transform(F.array(F.split(joined, "\u0000", -1)),
                       lambda parts: F.when(F.size(parts) == 19, parts).otherwise(one_by_one))[0]


def _fields(lines: DataFrame, valid: bool = True) -> DataFrame:
    """Typed fields of matching lines whose time is a real date (``valid``), or the
    matching lines whose time is not (``valid=False``)."""
    step = lines.select("log_file", "line_no", "line", _groups(F.col("line")).alias("_p"))
    # The date check binds the array to a lambda variable, so a filter pushed below
    # this projection still runs the regex once.
    ok = F.exists(F.array(F.col("_p")), lambda p: _request_ts(p).isNotNull())
    step = step.where(ok if valid else ~ok)
    p = F.col("_p")
    return step.select(
        "log_file", "line_no", "line",
        _dash_null(p[0]).alias("ip"), _dash_null(p[2]).alias("user"), _request_ts(p).alias("request_ts"),
        _dash_null(p[12]).alias("method"), _dash_null(p[13]).alias("path"), _dash_null(p[14]).alias("protocol"),
        p[15].try_cast("int").alias("status"), _dash_null(p[16]).try_cast("long").alias("bytes"),
        _dash_null(p[17]).alias("referrer"), _dash_null(p[18]).alias("agent"))


def _matching(lines: DataFrame) -> DataFrame:
    return lines.where(F.coalesce(F.col("line").rlike(COMBINED_LOG), F.lit(False)))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Every line with ``parsed`` (the whole line matches and its time is a real date)
    and the typed fields (null for lines that do not match); ``request_ts`` is UTC."""
    good = _fields(_matching(lines)).withColumn("parsed", F.lit(True))
    bad = unparsed_lines(lines)
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in good.schema.fields[3:-1]]
    return good.unionByName(bad.select("log_file", "line_no", "line", *empty, F.lit(False).alias("parsed")))


REQUEST_COLUMNS = ["log_file", "line_no", "ip", "user", "request_ts", "method", "path", "protocol", "status",
                   "bytes", "referrer", "agent"]


def parsed_requests(lines: DataFrame) -> DataFrame:
    """Typed requests of the lines that parse in full.

    Lines are first filtered on one match of the format, so the field
    extraction runs only on matching lines and only once per line.
    """
    return _fields(_matching(lines)).select(*REQUEST_COLUMNS)


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not match the format, or whose time is not a real date."""
    no_match = lines.where(~F.coalesce(F.col("line").rlike(COMBINED_LOG), F.lit(False)))
    bad_date = _fields(_matching(lines), valid=False)
    return no_match.select("log_file", "line_no", "line").unionByName(bad_date.select("log_file", "line_no", "line"))


def page_of(path_col="path"):
    """The page: the path up to, not including, the first ``?``."""
    return F.substring_index(F.col(path_col), "?", 1)

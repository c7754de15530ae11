"""Tables survive a round trip through each file format unchanged (order-free checksum),
read back with a declared schema; compressed files and path filters included."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.plans import payments


@pytest.fixture(scope="module")
def txns(spark, small_root):
    return payments.txn_dedup(spark, small_root)


def _same(a, b):
    return payments.table_checksum(a).first() == payments.table_checksum(b.select(*a.columns)).first()


# Text formats keep microseconds and padding only when told to.
MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON = {"timestampNTZFormat": MICROS}
CSV = {"header": "true", "timestampNTZFormat": MICROS, "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"'}


@pytest.mark.parametrize("fmt,options", [
    ("parquet", {}), ("orc", {}), ("json", JSON), ("csv", CSV),
    ("csv", {**CSV, "compression": "gzip"}), ("json", {**JSON, "compression": "gzip"}),
])
def test_round_trip(spark, txns, fmt, options):
    path = os.path.join(tempfile.mkdtemp(prefix="tidewater-fmt-"), "t")
    txns.write.format(fmt).options(**options).save(path)
    back = spark.read.format(fmt).schema(txns.schema).options(**{k: v for k, v in options.items()
                                                                  if k != "compression"}).load(path)
    assert _same(txns, back)


def test_text_lines_and_glob_filter(spark, txns):
    base = tempfile.mkdtemp(prefix="tidewater-txt-")
    lines = txns.select(F.to_json(F.struct(*txns.columns), JSON).alias("value"))
    lines.write.text(os.path.join(base, "keep"))
    lines.limit(5).write.text(os.path.join(base, "skip"))
    back = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").text(
        os.path.join(base, "keep"))
    parsed = back.select(F.from_json("value", txns.schema, JSON).alias("r")).select("r.*")
    assert _same(txns, parsed)

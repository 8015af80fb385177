"""Exports: JSON documents round-trip, widths match a direct computation."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tradeledger.functions import formatting as fmt
from tradeledger.operators import documents, views
from tradeledger.sources import exports
from tradeledger.sources.books import Books


def _tiny(spark):
    return Books(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_json_documents_round_trip(spark):
    books = _tiny(spark)
    docs = documents.sale_detail(books)
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "documents")
    exports.export_json(docs, out)
    written = [json.loads(line) for line in spark.read.text(out).toPandas()["value"]]
    by_id = {d["id"]: d for d in written}
    rows = docs.collect()
    assert len(by_id) == len(rows)
    for r in rows[:200]:
        d = by_id[r["id"]]
        assert set(d) == set(docs.columns)            # nulls are kept, not dropped
        assert d["reference"] == r["reference"]
        assert len(d["items"]) == len(r["items"])
        assert len(d["payments"]) == len(r["payments"])
        assert d["sale_date"] == r["sale_date"].isoformat()


def test_column_widths_match_direct_computation(spark):
    books = _tiny(spark)
    summary = views.sales_summary(books)
    got = {r["column_name"]: r["width"]
           for r in exports.report_column_widths(summary, "Sales").collect()}
    text = exports.report_as_text(summary, "Sales").toPandas()
    for header in text.columns:
        longest = max([len(v) for v in text[header]] + [0])
        assert got[header] == min(max(len(header), longest) + 2, 40)


def test_formatting_examples(spark):
    df = spark.createDataFrame([(1234.5, "bank_transfer", "inflow")],
                               "amount double, method string, direction string")
    df = df.select(F.col("amount").cast("decimal(15,2)").alias("amount"), "method", "direction")
    row = df.select(fmt.currency("amount").alias("a"), fmt.method_label("method").alias("m"),
                    fmt.direction_label("direction").alias("d"),
                    fmt.short_date(F.lit("2024-03-05").cast("date")).alias("s"),
                    fmt.short_date(F.lit(None).cast("date")).alias("n")).first()
    assert row["a"] == "GHS 1,234.50"
    assert row["m"] == "bank transfer"
    assert row["d"] == "Inflow"
    assert row["s"] == "05 Mar 2024"
    assert row["n"] == "—"

"""Report sinks: formatted report files, bundles, JSON documents, widths.

A report layout is a list of (header, column expression) pairs.  Exports
write with Spark's own CSV and JSON writers, one folder per report, so the
write is as parallel as the report.  A bundle writes its manifest last: a
bundle folder without a manifest is unfinished.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradeledger.functions import formatting as fmt
from tradeledger.functions.money import bags
from tradeledger.functions.period import as_datetime

def layouts() -> dict[str, list[tuple[str, Column]]]:
    """The report layouts: (header, value) pairs in column order."""
    return {
    "Sales": [
        ("Reference", F.col("reference")), ("Buyer", F.col("buyer")),
        ("Warehouse", F.col("warehouse")), ("Date", fmt.short_date("sale_date")),
        ("Total (GHS)", F.coalesce(F.col("total_amount"), F.lit(0))),
        ("Balance (GHS)", F.coalesce(F.col("balance_due"), F.lit(0))),
        ("Status", fmt.status_label("status"))],
    "Purchases": [
        ("Reference", F.col("reference")), ("Supplier", F.col("supplier")),
        ("Warehouse", F.col("warehouse")), ("Date", fmt.short_date("purchase_date")),
        ("Total (GHS)", F.coalesce(F.col("total_amount"), F.lit(0))),
        ("Balance (GHS)", F.coalesce(F.col("balance_due"), F.lit(0))),
        ("Status", fmt.status_label("status")), ("Notes", F.lit(""))],
    "Inventory_Stock": [
        ("Grain", F.col("grain")), ("Variety", F.col("variety")),
        ("Warehouse", F.col("warehouse")), ("Region", F.col("region")),
        ("Stock (bags)", bags("quantity_kg")), ("Reorder Level (bags)", bags("reorder_level")),
        ("Low Stock Alert", fmt.yes_no("low_stock_alert")),
        ("Last Updated", fmt.short_date(F.to_date("last_updated")))],
    "Inventory_Movements": [
        ("Grain", F.col("grain")), ("Warehouse", F.col("warehouse")),
        ("Type", F.col("movement_type")), ("Reference", F.col("reference_no")),
        ("Qty (bags)", bags("quantity_kg")), ("Balance After (bags)", bags("balance_after")),
        ("Date", fmt.short_date(F.to_date("created_at")))],
    "Payments": [
        ("Reference", F.col("reference")), ("Party", F.col("party_name")),
        ("Party Type", F.col("party_type")), ("Direction", fmt.direction_label("direction")),
        ("Amount (GHS)", F.coalesce(F.col("amount"), F.lit(0))),
        ("Method", fmt.method_label("method")), ("Transaction Ref", F.col("transaction_ref")),
        ("Date", fmt.short_date("payment_date"))],
    "Receivables": [
        ("Buyer", F.col("buyer")), ("Phone", F.col("phone")),
        ("Open Orders", F.coalesce(F.col("open_orders"), F.lit(0))),
        ("Outstanding (GHS)", F.coalesce(F.col("total_outstanding"), F.lit(0)))],
    "Payables": [
        ("Supplier", F.col("supplier")), ("Phone", F.col("phone")),
        ("Open Orders", F.coalesce(F.col("open_orders"), F.lit(0))),
        ("Outstanding (GHS)", F.coalesce(F.col("total_outstanding"), F.lit(0)))],
    "Warehouses": [
        ("Name", F.col("name")), ("Location", F.col("location")), ("Region", F.col("region")),
        ("Capacity (bags)", bags("capacity_kg")), ("Total Stock (bags)", bags("total_stock_kg")),
        ("Grain Types", F.coalesce(F.col("grain_types"), F.lit(0))),
        ("Utilization %", F.coalesce(F.col("utilization_pct"), F.lit(0))),
        ("Manager", F.col("manager_name")), ("Phone", F.col("phone"))],
    "Suppliers": [
        ("Code", F.col("code")), ("Full Name", F.col("full_name")),
        ("Company", F.col("company_name")), ("Phone", F.col("phone")),
        ("Alt Phone", F.col("alt_phone")), ("Email", F.col("email")),
        ("Region", F.col("region")), ("Address", F.col("address")),
        ("Bank Name", F.col("bank_name")), ("Bank Account", F.col("bank_account")),
        ("MoMo Number", F.col("momo_number")), ("Rating", F.coalesce(F.col("rating"), F.lit(0)))],
    "Buyers": [
        ("Code", F.col("code")), ("Full Name", F.col("full_name")),
        ("Company", F.col("company_name")), ("Phone", F.col("phone")),
        ("Alt Phone", F.col("alt_phone")), ("Email", F.col("email")),
        ("Region", F.col("region")), ("Address", F.col("address")),
        ("Credit Limit (GHS)", F.coalesce(F.col("credit_limit"), F.lit(0))),
        ("Outstanding (GHS)", F.coalesce(F.col("credit_balance"), F.lit(0))),
        ("MoMo Number", F.col("momo_number"))],
    "Grains": [
        ("Name", F.col("name")), ("Variety", F.col("variety")),
        ("Default Unit", F.col("default_unit")), ("Description", F.col("description")),
        ("Status", fmt.active_label("is_active"))],
    }


def dated_name(report: str, as_of=None) -> str:
    """'<report>_<UTC date of as_of>'."""
    return f"{report}_{as_datetime(as_of).date().isoformat()}"


def format_report(df: DataFrame, layout: str) -> DataFrame:
    """Project, format and relabel a report's columns by its layout."""
    return df.select(*[expr.alias(header) for header, expr in layouts()[layout]])


def report_as_text(df: DataFrame, layout: str) -> DataFrame:
    """Every cell of a formatted report as text, as written to a file.

    Numbers are plain, with the places of their column and no grouping: counts
    have none, money two.  Nulls are empty text.
    """
    out = format_report(df, layout)
    cols = []
    for field in out.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "double":
            c = c.cast("decimal(38,2)")
        cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(field.name))
    return out.select(*cols)


def export_report(df: DataFrame, layout: str, folder: str, as_of=None,
                  name: str | None = None) -> tuple[str, int]:
    """Write a report as a headed CSV folder named '<name or layout>_<date>'.

    Returns the folder and the number of rows, counted while they are written.
    """
    path = os.path.join(folder, dated_name(name or layout, as_of))
    seen = Observation()
    (report_as_text(df, layout).observe(seen, F.count(F.lit(1)).alias("rows"))
     .write.option("header", True).option("emptyValue", "").csv(path))
    return path, seen.get["rows"]


def export_bundle(reports: dict[str, tuple[DataFrame, str]], folder: str, as_of=None) -> DataFrame:
    """Several named reports under one dated folder, with a manifest last.

    ``reports`` maps a report name to (data, layout).  Each report is
    written once and its rows are counted on the way.
    """
    spark = next(iter(reports.values()))[0].sparkSession
    day = as_datetime(as_of).date().isoformat()
    bundle = os.path.join(folder, f"bundle_{day}")
    rows = []
    for name, (df, layout) in reports.items():
        _, count = export_report(df, layout, bundle, as_of, name)
        rows.append((name, count, dated_name(name, as_of)))
    manifest = spark.createDataFrame(rows, "report string, row_count long, file_name string")
    manifest.coalesce(1).write.json(os.path.join(bundle, "_manifest"))
    return spark.read.json(os.path.join(bundle, "_manifest")).select(
        "report", F.col("row_count").cast("long"), "file_name")


def report_column_widths(df: DataFrame, layout: str, cap: int = 40) -> DataFrame:
    """Display width of each report column: min(max(header, longest cell) + 2, cap).

    One aggregate pass computes every column's longest cell; the result is
    unpivoted into one row per column.
    """
    text = report_as_text(df, layout)
    headers = [h for h, _ in layouts()[layout]]
    longest = text.agg(*[F.coalesce(F.max(F.length(F.col(f"`{h}`"))), F.lit(0)).alias(f"c{i}")
                         for i, h in enumerate(headers)])
    stacked = longest.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(h).alias("column_name"),
                 F.col(f"c{i}").alias("longest")) for i, h in enumerate(headers)])).alias("s"))
    return stacked.select(
        F.col("s.position").cast("int").alias("position"), F.col("s.column_name").alias("column_name"),
        F.least(F.greatest(F.length(F.col("s.column_name")), F.col("s.longest")) + 2, F.lit(cap))
        .cast("int").alias("width"))


def to_json_documents(df: DataFrame, key: str = "id") -> DataFrame:
    """One JSON text per row with every column, nulls written as null."""
    return df.select(F.col(key), F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                           {"ignoreNullFields": "false",
                                            "dateFormat": "yyyy-MM-dd"}).alias("doc"))


def export_json(df: DataFrame, folder: str, key: str = "id") -> DataFrame:
    """Write documents as JSON lines and return (key, doc) read back."""
    to_json_documents(df, key).select("doc").write.text(folder)
    kind = df.schema[key].dataType
    return df.sparkSession.read.text(folder).select(
        F.get_json_object("value", f"$.{key}").cast(kind).alias(key), F.col("value").alias("doc"))

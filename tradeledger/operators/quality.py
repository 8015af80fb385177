"""Data-quality rules of the books: required, domain, unique, reference.

Each check returns one row per violation, so a violation never fails a job.
Row-level checks are a single pass per table: every rule of the table is a
column expression, the failing rule names are collected into an array and
exploded.  Uniqueness is an aggregate per key; references are anti joins
against the parent ids (distinct ids only, so a hot parent costs nothing).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.sources.books import Books
from tradeledger.sources.schemas import (
    BOOK_TABLES, MOVEMENT_TYPES, ORDER_STATUSES, PARTY_TYPES, PAYMENT_DIRECTIONS,
    PAYMENT_METHODS, REQUIRED_COLUMNS, UNITS)

# Maximum text lengths, in characters.
MAX_LENGTHS = {
    "grains": {"name": 100},
    "warehouses": {"name": 150, "phone": 30},
    "suppliers": {"full_name": 200, "company_name": 200, "phone": 30, "alt_phone": 30,
                  "momo_number": 30, "email": 150, "code": 20},
    "buyers": {"full_name": 200, "company_name": 200, "phone": 30, "alt_phone": 30,
               "momo_number": 30, "email": 150, "code": 20},
    "purchases": {"reference": 30},
    "sale_orders": {"reference": 30},
    "purchase_items": {"quality_grade": 20},
    "stock_movements": {"reference_no": 30},
    "payments": {"reference": 30, "transaction_ref": 30, "bank_reference": 100},
}

ENUMS = {
    "status": ORDER_STATUSES, "method": PAYMENT_METHODS, "direction": PAYMENT_DIRECTIONS,
    "movement_type": MOVEMENT_TYPES, "unit": UNITS, "default_unit": UNITS,
    "party_type": PARTY_TYPES,
}

POSITIVE = {
    "purchase_items": ["quantity", "price_per_kg"],
    "sale_order_items": ["quantity", "price_per_kg"],
    "payments": ["amount"],
}
NON_NEGATIVE = {"inventory": ["quantity_kg"]}

UNIQUE_KEYS = {
    "grains": [["id"], ["name"]],
    "warehouses": [["id"]],
    "inventory": [["id"], ["grain_id", "warehouse_id"]],
    "suppliers": [["id"], ["code"]],
    "buyers": [["id"], ["code"]],
    "purchases": [["id"], ["reference"]],
    "purchase_items": [["id"]],
    "sale_orders": [["id"], ["reference"]],
    "sale_order_items": [["id"]],
    "stock_movements": [["id"]],
    "payments": [["id"], ["reference"]],
}

FOREIGN_KEYS = [
    ("purchases", "supplier_id", "suppliers"),
    ("sale_orders", "buyer_id", "buyers"),
    ("purchases", "warehouse_id", "warehouses"),
    ("sale_orders", "warehouse_id", "warehouses"),
    ("inventory", "warehouse_id", "warehouses"),
    ("stock_movements", "warehouse_id", "warehouses"),
    ("purchase_items", "grain_id", "grains"),
    ("sale_order_items", "grain_id", "grains"),
    ("inventory", "grain_id", "grains"),
    ("stock_movements", "grain_id", "grains"),
    ("purchase_items", "purchase_id", "purchases"),
    ("sale_order_items", "sale_id", "sale_orders"),
]

PARTY_TABLES = ("suppliers", "buyers")


def _violations(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row id, column) whose rule fails; exact repeats once."""
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, row_id bigint, column_name string")
    failing = F.array_compact(F.array(*[F.when(cond, F.lit(col)) for col, cond in rules]))
    return (df.select(F.col("id").alias("row_id"), F.explode(failing).alias("column_name"))
            .distinct()
            .select(F.lit(table).alias("table_name"), "row_id", "column_name"))


def required_rules(table: str) -> list[tuple[str, Column]]:
    rules = [(c, F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]
    if table in PARTY_TABLES:
        rules += [(c, F.col(c).isNotNull() & (F.trim(F.col(c)) == ""))
                  for c in ("full_name", "phone")]
    return rules


def domain_rules(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    cols = set(df.columns)
    rules = []
    for c, values in ENUMS.items():
        if c in cols:
            rules.append((c, ~F.col(c).isin(values)))
    if "rating" in cols:
        rules.append(("rating", (F.col("rating") < 1) | (F.col("rating") > 5)))
    for c in POSITIVE.get(table, []):
        rules.append((c, F.col(c) <= 0))
    for c in NON_NEGATIVE.get(table, []):
        rules.append((c, F.col(c) < 0))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        rules.append((c, F.length(F.col(c)) > n))
    return [(c, F.coalesce(cond, F.lit(False))) for c, cond in rules]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_required(books: Books, tables: list[str] | None = None) -> DataFrame:
    tables = tables or BOOK_TABLES
    return _union([_violations(books.table(t), t, required_rules(t)) for t in tables])


def check_domains(books: Books, tables: list[str] | None = None) -> DataFrame:
    tables = tables or BOOK_TABLES
    return _union([_violations(books.table(t), t, domain_rules(books.table(t), t))
                   for t in tables])


def check_unique(books: Books, tables: list[str] | None = None) -> DataFrame:
    """Key values held by more than one row (null keys never clash)."""
    tables = tables or BOOK_TABLES
    parts = []
    for t in tables:
        df = books.table(t)
        for key in UNIQUE_KEYS[t]:
            value = (F.col(key[0]).cast("string") if len(key) == 1
                     else F.concat_ws(",", *[F.col(k).cast("string") for k in key]))
            nonnull = F.lit(True)
            for k in key:
                nonnull = nonnull & F.col(k).isNotNull()
            parts.append(df.filter(nonnull).groupBy(value.alias("key_value"))
                         .agg(F.count(F.lit(1)).alias("copies"))
                         .filter(F.col("copies") > 1)
                         .select(F.lit(t).alias("table_name"),
                                 F.lit(",".join(key)).alias("key_name"), "key_value", "copies"))
    return _union(parts)


def check_references(books: Books, tables: list[str] | None = None) -> DataFrame:
    """Rows whose foreign key names no parent (inactive parents count)."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        if tables and child not in tables:
            continue
        c = books.table(child).filter(F.col(col).isNotNull()).select("id", col)
        p = books.table(parent).select(F.col("id").alias("_pid"))
        parts.append(c.join(p, c[col] == p._pid, "left_anti").distinct().select(
            F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
            F.lit(col).alias("column_name"), F.col(col).alias("missing_id")))
    return _union(parts)


def row_rule_violations(books: Books, tables: list[str] | None = None) -> DataFrame:
    """Required and domain violations of every table in one pass per table.

    One row per (table_name, rule, row_id, column_name); exact repeated
    rows give one row.
    """
    parts = []
    for t in tables or BOOK_TABLES:
        df = books.table(t)
        tagged = ([("required", c, cond) for c, cond in required_rules(t)]
                  + [("domain", c, cond) for c, cond in domain_rules(df, t)])
        failing = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
            for rule, c, cond in tagged]))
        parts.append(df.select(F.col("id").alias("row_id"), F.explode(failing).alias("v"))
                     .select(F.lit(t).alias("table_name"), "v.rule", "row_id", "v.column_name")
                     .distinct())
    return _union(parts)


def validate_books(books: Books) -> DataFrame:
    """Violation counts per table and rule (only rules with violations)."""
    rows = (row_rule_violations(books).groupBy("table_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations")))
    refs = (check_references(books).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("violations"))
            .select("table_name", F.lit("reference").alias("rule"), "violations"))
    uniq = (check_unique(books).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("violations"))
            .select("table_name", F.lit("unique").alias("rule"), "violations"))
    return rows.unionByName(refs).unionByName(uniq)


RULES = ("required", "domain", "unique", "reference")


def with_faults(books: Books, table: str, rules=RULES) -> DataFrame:
    """The table's rows with ``faults``, an array of 'rule: column' that is empty for valid rows.

    Of the rows that share a unique key the earliest (by seq, else created_at, else id)
    is valid.  Copies of a row are numbered first, so that exactly one of them is.
    Rows without a key are each their own group, so they do not meet in one task.
    """
    df = books.table(table)
    columns = df.columns
    checks = [("required", c, v) for c, v in required_rules(table)] + [
        ("domain", c, v) for c, v in domain_rules(df, table)]
    if "unique" in rules:
        order = [F.col(c) for c in ("seq", "created_at", "id") if c in columns]
        rest = [F.col(c) for c in columns]
        for i, key in enumerate(UNIQUE_KEYS[table]):
            blank = reduce(Column.__or__, [F.col(k).isNull() for k in key])
            group = Window.partitionBy(*key, F.when(blank, F.xxhash64("id", *columns))).orderBy(*order, *rest)
            df = df.withColumn(f"_rank{i}", F.row_number().over(group))
            rest = rest + [F.col(f"_rank{i}")]
            checks.append(("unique", ",".join(key), ~blank & (F.col(f"_rank{i}") > 1)))
    if "reference" in rules:
        for child, column, parent in FOREIGN_KEYS:
            if child == table:
                known = books.table(parent).select(F.col("id").alias(f"_{column}")).distinct()
                df = df.join(known, F.col(column) == F.col(f"_{column}"), "left")
                checks.append(("reference", column, F.col(column).isNotNull() & F.col(f"_{column}").isNull()))
    found = [F.when(fault, F.lit(f"{rule}: {name}")) for rule, name, fault in checks if rule in rules]
    return df.select(*columns, F.array_compact(F.array(*found)).alias("faults"))

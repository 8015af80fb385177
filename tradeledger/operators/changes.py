"""Change sets on orders and master data, taken from the request log.

Each job takes the current tables and the requests of its kinds and returns
the new table state (or a verdict per request).  "Latest wins" rules are
``max_by(..., seq)`` aggregates, which Spark combines map-side, so even a
record named by a large share of the requests costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.money import to_input_number
from tradeledger.operators.sequencing import number_rows, party_code, running_last, seq_ranges
from tradeledger.operators.sides import SALE, SIDES, Side
from tradeledger.sources.books import Books
from tradeledger.sources.requests import as_date, as_id, empty_to_null, requests_of
from tradeledger.sources.schemas import MONEY, ORDER_STATUSES, PARTY_FIELDS



def latest_key() -> Column:
    """Ordering of requests: arrival order, ties by request id."""
    return F.struct("seq", "request_id")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- orders

def set_order_status(books: Books) -> DataFrame:
    """Manual status changes: the latest valid change per order wins."""
    parts = []
    for s in SIDES:
        r = requests_of(books.requests, [s.status_kind])
        orders = books.table(s.orders)
        ids = orders.select(F.col("id").alias("_oid"))
        valid = (r.select("request_id", "seq", "target_id", "received_at",
                          F.col("b.status").alias("new_status"))
                 .filter(F.col("new_status").isin(ORDER_STATUSES))
                 .join(ids, F.col("target_id") == ids._oid, "left_semi"))
        latest = valid.groupBy("target_id").agg(
            F.max_by(F.struct("new_status", "received_at"), latest_key()).alias("_l"))
        parts.append(orders.join(latest, orders.id == latest.target_id, "left").select(
            F.lit(s.name).alias("side"), "id",
            F.coalesce(F.col("_l.new_status"), F.col("status")).alias("status"),
            F.coalesce(F.col("_l.received_at"), F.col("updated_at")).alias("updated_at")))
    return _union_all(parts)


def amend_requests(books: Books) -> DataFrame:
    """amend_sale requests with their verdict and the fields they give."""
    r = requests_of(books.requests, ["amend_sale"])
    sales = books.sale_orders.select(F.col("id").alias("_sid"))
    buyers = books.buyers.select(F.col("id").alias("_bid"))
    sites = books.warehouses.select(F.col("id").alias("_wid"))
    df = r.select("request_id", "seq", "target_id", "received_at",
                  as_id(F.col("b.buyer_id")).alias("buyer_id"),
                  empty_to_null(F.col("b.buyer_id")).isNotNull().alias("_buyer_given"),
                  as_id(F.col("b.warehouse_id")).alias("warehouse_id"),
                  empty_to_null(F.col("b.warehouse_id")).isNotNull().alias("_site_given"),
                  as_date(F.col("b.sale_date")).alias("sale_date"),
                  as_date(F.col("b.delivery_date")).alias("delivery_date"),
                  empty_to_null(F.col("b.notes")).alias("notes"),
                  F.coalesce(to_input_number(F.col("b.tt_fee")), F.lit(0)).cast(MONEY).alias("tt_fee"),
                  F.coalesce(to_input_number(F.col("b.misc_fee")), F.lit(0)).cast(MONEY).alias("misc_fee"))
    df = (df.join(sales, df.target_id == sales._sid, "left")
          .join(buyers, df.buyer_id == buyers._bid, "left")
          .join(sites, df.warehouse_id == sites._wid, "left"))
    reason = (F.when(F.col("_sid").isNull(), "unknown sale")
              .when(F.col("_buyer_given") & F.col("_bid").isNull(), "unknown buyer")
              .when(F.col("_site_given") & F.col("_wid").isNull(), "unknown warehouse"))
    return df.withColumn("reason", reason).drop("_sid", "_bid", "_wid", "_buyer_given", "_site_given")


def amended(sales: DataFrame, amendments: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Sales joined with their accepted amendments, and the columns that these change.

    Party, site and date keep their value when not given, so each takes the
    last value given by any accepted amendment of the sale.  Delivery date,
    notes and fees are set by every amendment, so they come from the latest.
    """
    ok = amendments.filter(F.col("reason").isNull())
    last = ok.groupBy("target_id").agg(
        F.max_by(F.struct("delivery_date", "notes", "tt_fee", "misc_fee", "received_at"),
                 latest_key()).alias("_l"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), latest_key())).alias(f"_{c}")
          for c in ("buyer_id", "warehouse_id", "sale_date")])
    found = F.col("target_id").isNotNull()
    new = {c: F.coalesce(f"_{c}", c) for c in ("buyer_id", "warehouse_id", "sale_date")}
    new |= {c: F.when(found, F.col(f"_l.{c}")).otherwise(F.col(c)) for c in ("delivery_date", "notes")}
    new |= {c: F.when(found, F.col(f"_l.{c}")) for c in ("tt_fee", "misc_fee")}
    new["updated_at"] = F.when(found, F.col("_l.received_at")).otherwise(F.col("updated_at"))
    return sales.join(last, sales.id == last.target_id, "left"), new


def amend_sales(books: Books) -> DataFrame:
    """Sales after amendments, applied in arrival order; see ``amended``."""
    joined, new = amended(books.sale_orders, amend_requests(books))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in (
        "id", "buyer_id", "warehouse_id", "sale_date", "delivery_date", "notes", "tt_fee", "misc_fee", "total_amount", "updated_at")])


def amended_sales_table(books: Books, amended: DataFrame) -> DataFrame:
    """The sales with the fields that ``amend_sales`` returns; the books have no columns for fees."""
    sales = books.sale_orders
    new = [c for c in sales.columns if c in amended.columns]
    return sales.select("id", *[c for c in sales.columns if c not in new]).join(
        amended.select(new).dropDuplicates(["id"]), "id").select(sales.columns)


def delete_sales(books: Books) -> DataFrame:
    """Deletion of sales with their lines and inflow payments.

    Only the first request for an existing sale succeeds; later ones find
    nothing to delete.
    """
    r = requests_of(books.requests, ["delete_sale"]).select("request_id", "seq", "target_id")
    sales = books.sale_orders.select(F.col("id").alias("_sid"))
    first = (r.join(sales, r.target_id == sales._sid, "left_semi")
             .groupBy("target_id").agg(F.min(F.struct("seq", "request_id")).alias("_f"))
             .select(F.col("_f.request_id").alias("_rid")))
    # Only rows of the named sales are grouped, not the whole tables.
    lines = (books.sale_order_items.join(r, F.col("sale_id") == r.target_id, "left_semi")
             .groupBy(F.col("sale_id").alias("_ls")).agg(F.count(F.lit(1)).alias("_nl")))
    pays = (books.payments.filter(F.col("direction") == "inflow")
            .join(r, F.col("transaction_id") == r.target_id, "left_semi").groupBy(F.col("transaction_id").alias("_pt")).agg(F.count(F.lit(1)).alias("_np")))
    j = (r.join(first, r.request_id == first._rid, "left")
         .join(lines, r.target_id == lines._ls, "left")
         .join(pays, r.target_id == pays._pt, "left"))
    ok = F.col("_rid").isNotNull()
    return j.select("request_id", "seq", "target_id", ok.alias("accepted"),
                    F.when(ok, F.coalesce("_nl", F.lit(0))).otherwise(0).cast("long").alias("lines_removed"),
                    F.when(ok, F.coalesce("_np", F.lit(0))).otherwise(0).cast("long").alias("payments_removed"))


def deleted_sales_tables(books: Books, deletions: DataFrame) -> dict[str, DataFrame]:
    """New sale_orders, sale_order_items and payments without deleted sales."""
    gone = deletions.filter("accepted").select(F.col("target_id").alias("_gone"))
    s = books.sale_orders.join(gone, F.col("id") == gone._gone, "left_anti")
    li = books.sale_order_items.join(gone, F.col("sale_id") == gone._gone, "left_anti")
    p = books.payments
    p = p.join(gone, (p.transaction_id == gone._gone) & (p.direction == "inflow"), "left_anti")
    return {"sale_orders": s, "sale_order_items": li, "payments": p}


# ---------------------------------------------------------------- parties

def _text_given(c: str) -> Column:
    return F.coalesce(F.col(f"b.{c}") != "", F.lit(False))


def party_requests(books: Books) -> DataFrame:
    """create_supplier and create_buyer requests with their verdict."""
    r = requests_of(books.requests, ["create_supplier", "create_buyer"])
    rating = F.col("b.rating").try_cast("decimal(20,4)")
    reason = (F.when(~_text_given("full_name"), "missing full_name")
              .when(~_text_given("phone"), "missing phone")
              .when(F.col("b.rating").isNotNull()
                    & (rating.isNull() | (rating < 1) | (rating > 5)), "rating outside 1-5"))
    return r.withColumn("reason", reason)


def register_parties(books: Books) -> DataFrame:
    """Verdict and new code of every party creation request."""
    df = party_requests(books)
    parts = []
    for kind, table, prefix in (("create_supplier", "suppliers", "SUP"),
                                ("create_buyer", "buyers", "BUY")):
        existing = books.table(table).agg(F.count(F.lit(1)).alias("_existing"))
        ranges = seq_ranges(books.requests.filter(F.col("kind") == kind))
        ok = df.filter((F.col("kind") == kind) & F.col("reason").isNull()).select(
            "request_id", "seq")
        numbered = number_rows(ok, ["seq", "request_id"], "_i", ranges=ranges).crossJoin(existing)
        parts.append(numbered.select("request_id", party_code(
            prefix, F.col("_i") + F.col("_existing")).alias("code"),
            (F.col("_i") + F.col("_existing")).alias("n")))
    codes = _union_all(parts)
    return (df.join(codes, on="request_id", how="left")
            .select("request_id", "seq", "kind", F.col("reason").isNull().alias("accepted"),
                    "code"))


def new_parties(books: Books, side: Side, registered: DataFrame) -> DataFrame:
    """Accepted suppliers or buyers as rows of their table: active, and buyers with no credit used."""
    kind = f"create_{side.party_type}"
    given = {f: patched(f) for f in books.table(side.parties).columns if f in PARTY_FIELDS}
    given |= {"code": F.col("code"), "is_active": F.lit(True)}
    if side is SALE:
        given |= {"credit_limit": F.coalesce(patched("credit_limit"), F.lit(0)), "credit_balance": F.lit(0)}
    return (requests_of(books.requests, [kind]).join(registered.filter("accepted").select("request_id", "code"), "request_id")
            .select(F.xxhash64(F.lit(kind), "request_id").alias("id"), *[v.alias(f) for f, v in given.items()],
                    F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at")))


def assign_party_codes(books: Books) -> DataFrame:
    """BUY- codes of accepted new buyers, continuing the count of buyers."""
    df = party_requests(books)
    existing = books.buyers.agg(F.count(F.lit(1)).alias("_existing"))
    ok = df.filter((F.col("kind") == "create_buyer") & F.col("reason").isNull()).select(
        "request_id", "seq")
    ranges = seq_ranges(books.requests.filter(F.col("kind") == "create_buyer"))
    numbered = number_rows(ok, ["seq", "request_id"], "_i", ranges=ranges).crossJoin(existing)
    n = (F.col("_i") + F.col("_existing")).cast("long")
    return numbered.select("request_id", "seq", n.alias("n"), party_code("BUY", n).alias("code"))


PATCHABLE = [f for f in PARTY_FIELDS if f not in ("code", "id_type", "id_number", "credit_balance")]
PATCH_OUT = ["phone", "email", "region", "rating", "notes", "is_active"]


def patched(field: str) -> Column:
    """The value that a patch gives a field, in the field's type; null if absent or unreadable."""
    given = F.col(f"b.{field}")
    if field == "rating":
        return as_id(given).try_cast("smallint")
    if field == "credit_limit":
        return F.round(to_input_number(given), 2).try_cast(MONEY)
    return given.try_cast("boolean") if field == "is_active" else given


def patch_parties(books: Books) -> DataFrame:
    """Parties after partial updates: the last non-null given value wins.

    Each field is resolved independently: the latest accepted patch of the
    party that gives the field a non-null value (an empty text counts).
    Protected fields are never taken from a patch.
    """
    parts = []
    for s in SIDES:
        r = requests_of(books.requests, [f"patch_{s.party_type}"])
        parties = books.table(s.parties)
        latest = (r.select("target_id", "received_at", latest_key().alias("_key"),
                           *[patched(c).alias(f"_{c}") for c in PATCH_OUT])
                  .groupBy("target_id").agg(
                      F.max_by("received_at", "_key").alias("_stamp"),
                      *[F.max_by(f"_{c}", F.when(F.col(f"_{c}").isNotNull(), F.col("_key"))).alias(f"_{c}")
                        for c in PATCH_OUT]))
        parts.append(parties.join(latest, parties.id == latest.target_id, "left").select(
            F.lit(s.party_type).alias("side"), "id", "code",
            *[F.coalesce(f"_{c}", c).alias(c) for c in PATCH_OUT],
            F.coalesce("_stamp", "updated_at").alias("updated_at")))
    return _union_all(parts)


def party_audit_log(books: Books, users: DataFrame) -> DataFrame:
    """Who changed which field of which party, with the value before and after.

    Patches and deactivations are taken together in arrival order.  A field's
    value before a request is what the latest earlier request gave it, else the
    stored one; requests that leave a value as it was have no row.
    """
    parts = []
    for s in SIDES:
        parties = books.table(s.parties)
        fields = [f for f in PATCHABLE if f in parties.columns]

        def by_field(value) -> Column:
            return F.explode(F.array(*[F.struct(F.lit(f).alias("field"), value(f).cast("string").alias("value"))
                                       for f in fields])).alias("_f")

        columns = ["request_id", "seq", "recorded_by", F.col("target_id").alias("record_id")]
        patches = (requests_of(books.requests, [f"patch_{s.party_type}"])
                   .select(*columns, by_field(patched)).select("*", "_f.*").drop("_f").where("value is not null"))
        ended = requests_of(books.requests, [f"deactivate_{s.party_type}"]).select(
            *columns, F.lit("is_active").alias("field"), F.lit("false").alias("value"))
        given = patches.unionByName(ended)
        stored = (parties.join(given.select(F.col("record_id").alias("id")), "id", "left_semi")
                  .select(F.col("id").alias("record_id"), by_field(F.col))
                  .select("record_id", "_f.field", F.col("_f.value").alias("stored")))
        parts.append(running_last(given, ["record_id", "field"], ["seq", "request_id"], "value", "earlier",
                                  inclusive=False)
                     .join(stored, ["record_id", "field"])
                     .withColumn("old_value", F.coalesce("earlier", "stored"))
                     .where(~F.col("old_value").eqNullSafe(F.col("value")))
                     .withColumn("table_name", F.lit(s.parties)))
    names = users.select(F.col("id").alias("recorded_by"), F.col("full_name").alias("user_name"))
    return _union_all(parts).join(names, "recorded_by", "left").select(
        "request_id", "seq", F.col("recorded_by").alias("user_id"), "user_name", "table_name", "record_id", "field",
        "old_value", F.col("value").alias("new_value"))


def deactivate_masters(books: Books) -> DataFrame:
    """Soft-deleted suppliers, buyers and grains; no guard, no new stamp."""
    parts = []
    for kind, table, label in (("deactivate_supplier", "suppliers", "supplier"),
                               ("deactivate_buyer", "buyers", "buyer"),
                               ("deactivate_grain", "grains", "grain")):
        targets = (requests_of(books.requests, [kind]).select(F.col("target_id").alias("_t"))
                   .filter(F.col("_t").isNotNull()).distinct())
        t = books.table(table)
        j = t.join(targets, t.id == targets._t, "left")
        parts.append(j.select(F.lit(label).alias("kind"), "id",
                              F.when(F.col("_t").isNotNull(), F.lit(False))
                              .otherwise(F.col("is_active")).alias("is_active"),
                              "updated_at"))
    return _union_all(parts)


def retire_warehouses(books: Books) -> DataFrame:
    """Retirement of sites in arrival order.

    A site holding stock is always refused ('holds stock').  Otherwise the
    first request for an existing active site succeeds and later ones find
    it inactive ('not found').
    """
    r = requests_of(books.requests, ["retire_warehouse"]).select("request_id", "seq", "target_id")
    stocked = (books.inventory.filter(F.col("quantity_kg") > 0)
               .select(F.col("warehouse_id").alias("_stocked")).distinct())
    active = books.warehouses.filter(F.col("is_active")).select(F.col("id").alias("_active"))
    r = (r.join(stocked, r.target_id == stocked._stocked, "left")
         .join(active, r.target_id == active._active, "left"))
    candidates = r.filter(F.col("_stocked").isNull() & F.col("_active").isNotNull())
    first = (candidates.groupBy("target_id").agg(F.min(F.struct("seq", "request_id")).alias("_f"))
             .select(F.col("_f.request_id").alias("_rid")))
    j = r.join(first, r.request_id == first._rid, "left")
    reason = (F.when(F.col("_stocked").isNotNull(), "holds stock")
              .when(F.col("_rid").isNull(), "not found"))
    return j.select("request_id", "seq", "target_id", reason.isNull().alias("accepted"),
                    reason.alias("reason"))


def retired_warehouses_table(books: Books, retirements: DataFrame) -> DataFrame:
    """The warehouses table with retired sites inactive."""
    done = retirements.filter("accepted").select(F.col("target_id").alias("_t"))
    w = books.warehouses
    j = w.join(done, w.id == done._t, "left")
    return j.select(*[F.when(F.col("_t").isNotNull(), F.lit(False)).otherwise(F.col(c)).alias(c)
                      if c == "is_active" else F.col(c) for c in w.columns])


__all__ = ["set_order_status", "amend_sales", "delete_sales", "register_parties",
           "assign_party_codes", "patch_parties", "party_audit_log", "deactivate_masters", "retire_warehouses"]

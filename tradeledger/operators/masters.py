"""Creating and changing grains and warehouses from a table of changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.sequencing import running_last, running_lasts, running_sum, seq_ranges
from tradeledger.session import checkpoint_dir
from tradeledger.sources.books import Books
from tradeledger.sources.requests import empty_to_null
from tradeledger.sources.schemas import TABLE_SCHEMAS, UNITS

FIELDS = {"grain": ["name", "variety", "default_unit", "description", "is_active"],
          "warehouse": ["name", "location", "region", "capacity_kg", "manager_name", "phone", "is_active"]}
ORDER = ["seq", "change_id"]


@dataclass
class MasterChanges:
    verdicts: DataFrame            # one row per change, with the row's values after it
    rejects: DataFrame             # change_id, seq, kind, reason
    tables: dict[str, DataFrame]   # the new grains and warehouses


def _changes(books: Books, changes: DataFrame, what: str) -> DataFrame:
    """Changes of one table, each once, with the row they aim at and a reason if they can never be accepted."""
    stored = books.table(f"{what}s").select(F.col("id").alias(f"{what}_id"), F.lit(True).alias("known"))
    creates = F.col("kind") == f"create_{what}"
    found = (changes.where(F.col("kind").isin(f"create_{what}", f"patch_{what}")).dropDuplicates(["change_id"])
             .join(stored, f"{what}_id", "left")
             .withColumn("row_id", F.when(creates, F.col("change_id")).otherwise(F.col(f"{what}_id")))
             .withColumn("creates", creates)
             .withColumn("is_active", F.when(creates, True).otherwise(F.col("is_active"))))
    reason = (F.when(creates & empty_to_null(F.col("name")).isNull(), "missing name")
              .when(~creates & F.col("known").isNull(), f"unknown {what}"))
    if what == "grain":
        for c in ("variety", "default_unit", "description"):
            found = found.withColumn(c, F.when(~creates | (F.col(c) != ""), F.col(c)))
        reason = reason.when(~F.col("default_unit").isin(UNITS), "unknown default_unit")
        found = found.withColumn("reason", reason).withColumn(
            "default_unit", F.when(creates, F.coalesce("default_unit", F.lit("kg"))).otherwise(F.col("default_unit")))
    else:
        found = found.withColumn("reason", reason)
    return found.select(*ORDER, "received_at", "kind", "row_id", "reason", *FIELDS[what])


def _names_taken(grains: DataFrame, naming: DataFrame, ranges: list[float]) -> DataFrame:
    """Whether another grain holds the name that a change gives, at that moment.

    A change counts as made if its ``taken`` is false.  Whether it is depends on
    earlier changes alone, so repeating this step settles at least the next
    undecided change of every chain, and ends with the answer of one change
    after the other.
    """
    start = grains.select(F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("long").alias("seq"),
                          F.col("id").alias("row_id"), "name", F.lit(False).alias("taken"))
    first = naming.agg(F.min("seq").alias("first"))
    named = (naming.select(start.columns).unionByName(start).crossJoin(first)
             .select("change_id", F.coalesce("seq", F.col("first") - 1).alias("seq"), "row_id", "name", "taken"))
    named = running_last(named, ["row_id"], ORDER, F.when(~F.col("taken"), F.col("name")), "held",
                         ranges=ranges, inclusive=False)
    # The row leaves its old name and takes the new one; a question counts holders and changes none.
    steps = F.explode(F.array(
        F.struct(F.col("held").alias("at"), F.when(F.col("taken"), 0).otherwise(-1).alias("step"), F.lit(0).alias("part")),
        F.struct(F.col("name").alias("at"), F.when(F.col("taken"), 0).otherwise(1).alias("step"), F.lit(1).alias("part"))))
    counted = running_sum(named.select("*", steps.alias("s")).select(*ORDER, "held", "s.*").where("at is not null"),
                          ["at"], [*ORDER, "part"], "step", "holders", ranges=ranges)
    others = F.col("holders") - F.col("step") - F.when((F.col("held") == F.col("at")) & (F.col("step") == 0), 1).otherwise(0)
    return counted.where("part = 1 and change_id is not null").select("change_id", (others > 0).alias("taken"))


def _settled_names(grains: DataFrame, naming: DataFrame) -> DataFrame:
    """change_id and taken of all changes that give a grain a name."""
    checkpoint_dir(grains.sparkSession)
    naming = naming.select(*ORDER, "row_id", "name", F.lit(False).alias("taken")).checkpoint()
    ranges = seq_ranges(naming)
    while True:
        found = _names_taken(grains, naming, ranges).withColumnRenamed("taken", "now")
        after = naming.join(found, "change_id").checkpoint()
        naming = after.drop("taken").withColumnRenamed("now", "taken")
        if after.where("taken <> now").isEmpty():
            return naming.select("change_id", "taken")


def apply_master_changes(books: Books, changes: DataFrame) -> MasterChanges:
    """Creates and patches in arrival order.

    A patch overwrites with what it gives.  Rejected are new rows without a name,
    patches of unknown rows, unknown units, and names that another grain holds at
    that moment; a rejected change changes nothing.  New rows get their change's id,
    so applying the same changes again adds none twice.
    """
    verdicts, rejects, tables = [], [], {}
    every = list(dict.fromkeys(FIELDS["grain"][:4] + FIELDS["warehouse"]))
    for what, fields in FIELDS.items():
        stored, found = books.table(f"{what}s"), _changes(books, changes, what)
        if what == "grain":
            names = _settled_names(stored, found.where("reason is null and name is not null"))
            found = found.join(names, "change_id", "left").withColumn(
                "reason", F.coalesce("reason", F.when(F.col("taken"), "name taken"))).drop("taken")
        made = found.where("reason is null")
        before = stored.select(F.col("id").alias("row_id"), *[F.col(f).alias(f"_{f}") for f in fields])
        after = (running_lasts(made, ["row_id"], ORDER, {f: f for f in fields}).join(before, "row_id", "left")
                 .withColumns({f: F.coalesce(f, f"_{f}") for f in fields}))
        verdicts.append(found.select(*ORDER, "kind", F.col("reason").isNull().alias("accepted"))
                        .join(after.select("change_id", *fields), "change_id", "left"))
        rejects.append(found.where("reason is not null").select(*ORDER, "kind", "reason"))
        tables[f"{what}s"] = _new_table(stored, after, fields)
    types = {f.name: f.dataType for name in ("grains", "warehouses") for f in TABLE_SCHEMAS[name].fields}
    both = verdicts[0].unionByName(verdicts[1], allowMissingColumns=True)
    return MasterChanges(both.select("change_id", "seq", "kind", "accepted", *[F.col(f).cast(types[f]) for f in every]),
                         rejects[0].unionByName(rejects[1]), tables)


def _new_table(stored: DataFrame, after: DataFrame, fields: list[str]) -> DataFrame:
    """The stored rows with their last values, and the new rows."""
    def last(c: str) -> Column:
        return F.max_by(c, F.struct(*ORDER)).alias(f"_{c}")

    final = after.groupBy(F.col("row_id").alias("id")).agg(
        *map(last, fields), last("received_at"), F.min("received_at").alias("_made"))
    changed = F.col("_received_at").isNotNull()
    known = stored.join(final, "id", "full_outer")
    columns = {**{f: F.when(changed, F.col(f"_{f}")).otherwise(F.col(f)) for f in fields},
               "created_at": F.coalesce("created_at", "_made"), "updated_at": F.coalesce("_received_at", "updated_at")}
    return known.select(*[columns[c].cast(stored.schema[c].dataType).alias(c) if c in columns else F.col(c)
                          for c in stored.columns])

"""Running totals and gap-free numbering that scale with skewed keys.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(seq))`` sends every
row of a key to one task; when one key holds a large share of the rows (one
stock pair holds a tenth of the ledger), that task becomes the job.  Here a
running total is computed in two levels:

1. rows are cut into ``seq`` ranges of about equal row counts (buckets); a window partitioned by
   (key, bucket) gives the total inside each bucket, so a hot key is spread
   over as many tasks as it has buckets;
2. per-(key, bucket) sums (a map-side combined aggregate, tiny) get an
   exclusive running total over buckets, which is joined back as an offset.

The result equals the one-level window exactly.  Numbering is the same
construction with a value of 1 and no key.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 10_000


def seq_ranges(df: DataFrame, seq_col: str = "seq", rows: int = ROWS_PER_RANGE) -> list[float]:
    """Bounds that cut ``seq`` into ranges of about ``rows`` rows each.

    They follow the rows, not the numbers, so one far-off ``seq`` costs one range.
    Pass a stored table: it is read for this one column, and nothing else reaches
    the driver.  Any bounds give right totals; these only spread the work.
    """
    seq = F.col(seq_col).cast("double")
    n = min(MAX_RANGES, df.count() // rows + 1)
    inner = [] if n == 1 else df.agg(F.percentile_approx(seq, [i / n for i in range(1, n)], 100 * n)).first()[0]
    return [-math.inf, *sorted(set(inner or [])), math.inf]


def in_ranges(df: DataFrame, ranges: list[float], seq_col: str = "seq", out: str = "_bucket") -> DataFrame:
    """The number of each row's range.  Doubles keep the order of ``seq``, which is all that is needed."""
    if len(ranges) == 2:
        return df.withColumn(out, F.lit(0.0))
    cut = Bucketizer(splits=ranges, inputCol="_seq", outputCol=out, handleInvalid="keep")
    return cut.transform(df.withColumn("_seq", F.col(seq_col).cast("double"))).drop("_seq")


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column | str,
                out: str, seq_col: str = "seq", ranges: list[float] | None = None,
                inclusive: bool = True, copies_of: str | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over rows of the same keys up to this row.

    ``order`` must start with ``seq_col`` and be a total order within a key.
    With ``inclusive=False`` the current row is left out.  If rows may be stored
    more than once, ``copies_of`` names their id, which ``order`` must end with:
    copies then lie side by side and only the first is kept, without another shuffle.
    """
    ranges = ranges or seq_ranges(df, seq_col)
    v = F.col(value) if isinstance(value, str) else value
    b = "_bucket"
    staged = in_ranges(df, ranges, seq_col, b)
    if copies_of:
        before = F.lag(copies_of).over(Window.partitionBy(*keys, b).orderBy(*order))
        staged = staged.withColumn("_copy", F.col(copies_of).eqNullSafe(before)).where("not _copy").drop("_copy")
    staged = staged.withColumn("_v", v)
    upto = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, b).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upto))
    local = staged.withColumn("_local", F.coalesce(F.sum("_v").over(local_w), F.lit(0)))
    totals = staged.groupBy(*keys, b).agg(F.sum("_v").alias("_bt"))
    before_w = (Window.partitionBy(*keys).orderBy(b)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(before_w), F.lit(0))) \
        .drop("_bt")
    joined = local.join(offsets, on=[*keys, b], how="inner")
    return joined.withColumn(out, F.col("_off") + F.col("_local")).drop(b, "_v", "_local", "_off")


def running_last(df: DataFrame, keys: list[str], order: list[str], value: Column | str,
                 out: str, seq_col: str = "seq", ranges: list[float] | None = None,
                 inclusive: bool = True) -> DataFrame:
    """``out`` = the last non-null ``value`` of the same keys up to this row."""
    return running_lasts(df, keys, order, {out: value}, seq_col, ranges, inclusive)


def running_lasts(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column | str],
                  seq_col: str = "seq", ranges: list[float] | None = None, inclusive: bool = True) -> DataFrame:
    """For each name in ``values``, the last non-null value of the same keys up to this row.

    Two levels as in ``running_sum``: the last value inside the row's bucket,
    else the last value of the latest earlier bucket that has one.
    """
    ranges = ranges or seq_ranges(df, seq_col)
    b = "_bucket"
    names = {out: (f"_v{i}", f"_carry{i}") for i, out in enumerate(values)}
    staged = in_ranges(df, ranges, seq_col, b).select("*", F.struct(*order).alias("_ord"),
                       *[(F.col(v) if isinstance(v, str) else v).alias(names[out][0]) for out, v in values.items()])
    upto = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, b).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upto))
    lasts = staged.groupBy(*keys, b).agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_ord"))).alias(v) for v, _ in names.values()])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, b, *[F.last(v, ignorenulls=True).over(before).alias(carry)
                                       for v, carry in names.values()])
    local = staged.withColumns({v: F.last(v, ignorenulls=True).over(local_w) for v, _ in names.values()})
    kept = [c for c in df.columns if c not in values]
    return local.join(carried, on=[*keys, b]).select(
        *kept, *[F.coalesce(v, carry).alias(out) for out, (v, carry) in names.items()])


def number_rows(df: DataFrame, order: list[str], out: str, start: Column | int = 0,
                seq_col: str = "seq", keys: list[str] | None = None, ranges: list[float] | None = None) -> DataFrame:
    """Gap-free 1-based numbers in ``order`` (plus ``start``), per key if given."""
    numbered = running_sum(df, keys or [], order, F.lit(1).cast("long"), out, seq_col, ranges)
    s = F.lit(start) if isinstance(start, int) else start
    return numbered.withColumn(out, (F.col(out) + s).cast("long"))


def document_number(prefix: str, year: Column, n: Column) -> Column:
    """'PREFIX-yyyy-nnnn': at least four digits, never cut (10000 stays)."""
    return F.format_string("%s-%d-%04d", F.lit(prefix), year, n)


def party_code(prefix: str, n: Column) -> Column:
    """'PREFIX-nnnn' with the same padding."""
    return F.format_string("%s-%04d", F.lit(prefix), n)

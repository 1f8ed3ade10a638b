"""Dense 1..N numbering in a global sort order, without a single partition.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here rows are range-partitioned on the sort key into as many buckets as their
number asks for, sorted and numbered inside their bucket, and shifted by the
running total of the bucket sizes (one row per bucket, broadcast).  Both the
rows and their buckets are pinned with a reliable ``checkpoint()`` in the
cluster's ``spark.checkpoint.dir``: the rows are computed once, and a lost
executor cannot change a number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


@dataclass(frozen=True)
class SortKey:
    """One sort column: direction and NULL placement."""

    name: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_first_(self) -> bool:
        return self.ascending if self.nulls_first is None else self.nulls_first

    def column(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first_ else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first_ else c.desc_nulls_last()


def asc(name: str, nulls_first: bool = True) -> SortKey:
    return SortKey(name, True, nulls_first)


def desc(name: str, nulls_first: bool = False) -> SortKey:
    return SortKey(name, False, nulls_first)


def _as_keys(order: Sequence[SortKey | str]) -> list[SortKey]:
    return [k if isinstance(k, SortKey) else asc(k) for k in order]


LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def _apply_offsets(numbered: DataFrame, sizes: DataFrame, out_col: str,
                   running_sum: tuple[str, str] | None) -> DataFrame:
    """Shift in-bucket numbers (and running sums) by earlier buckets' totals."""
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_cnt").over(prior), F.lit(0)))
    if running_sum:
        offsets = offsets.withColumn("_soff", F.sum("_bsum").over(prior))
    # One row per bucket of millions of rows, so broadcasting is safe.
    out = numbered.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(out_col, F.col("_off") + F.col("_rn"))
    if running_sum:
        _, name = running_sum
        out = out.withColumn(name, F.when(
            F.col("_soff").isNull() & F.col("_rs").isNull(), F.lit(None))
            .otherwise(F.coalesce(F.col("_soff"), F.lit(0)) + F.coalesce(F.col("_rs"), F.lit(0))))
    drop = ["_bucket", "_rn", "_cnt", "_off", "_rs", "_bsum", "_soff"]
    return out.drop(*[d for d in drop if d in out.columns])


def global_row_number(df: DataFrame, order: Sequence[SortKey | str], out_col: str,
                      running_sum: tuple[str, str] | None = None,
                      rows_per_bucket: int = 2_000_000,
                      rows: int | None = None) -> tuple[DataFrame, int]:
    """Add ``out_col`` = 1..N in ``order``; return the frame and N.

    ``running_sum=(value_col, out)`` also adds the cumulative sum of
    ``value_col`` over rows 1..this row (NULLs add nothing).  Rows equal in
    the whole sort key get consecutive numbers in an unspecified order and
    may lie in several buckets.  Pass ``rows``, the row count, if ``df`` is
    already checkpointed; it is then not stored a second time.
    """
    checkpoint_dir(df.sparkSession)
    if rows is None:
        df = df.checkpoint()
        rows = df.count()
    sort_cols = [*(k.column() for k in _as_keys(order)), F.col("_tie")]
    pinned = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(rows // rows_per_bucket + 1, *sort_cols)
              .sortWithinPartitions(*sort_cols).drop("_tie")
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    bucket = F.shiftright(F.col("_mid"), LOCAL_BITS)
    numbered = pinned.withColumn("_bucket", bucket).withColumn(
        "_rn", F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)) + 1)
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if running_sum:
        value = running_sum[0]
        aggs.append(F.sum(value).alias("_bsum"))
        so_far = Window.partitionBy("_bucket").orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        numbered = numbered.withColumn("_rs", F.sum(value).over(so_far))
    sizes = pinned.groupBy(bucket.alias("_bucket")).agg(*aggs)
    return _apply_offsets(numbered, sizes, out_col, running_sum).drop("_mid"), rows


def ntile_expr(position: Column, n: int, tiles: int) -> Column:
    """Tile 1..tiles for a 1-based position among ``n`` ordered rows.

    Groups are consecutive, differ in size by at most one, and the larger
    ones come first (the ``ntile`` rule).  With fewer rows than tiles the
    tiles run 1..n.
    """
    if n <= 0:
        return F.lit(None).cast("int")
    q, r = divmod(n, tiles)
    big = r * (q + 1)
    p = position - 1
    if q == 0:
        return (p + 1).cast("int")
    return F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(
        F.floor((p - big) / q) + r + 1).cast("int")


def global_ntile(df: DataFrame, order: Sequence[SortKey | str], tiles: int,
                 out_col: str, **kwargs) -> DataFrame:
    """``ntile(tiles)`` over a global order, computed without one partition."""
    numbered, n = global_row_number(df, order, "_pos", **kwargs)
    return numbered.withColumn(out_col, ntile_expr(F.col("_pos"), n, tiles)).drop("_pos")


def assign_keys(df: DataFrame, name: str, order_by: Sequence[SortKey | str],
                **kwargs) -> DataFrame:
    """Dense surrogate keys 1..N in ``order_by`` order, as column ``name``."""
    keyed, _ = global_row_number(df, order_by, name, **kwargs)
    return keyed

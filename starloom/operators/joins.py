"""Join helpers: size-checked broadcast and salting of hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest table that is broadcast, by the measure of ``size_in_bytes``.
BROADCAST_MAX_BYTES = 64 << 20
#: Rows of one key that a single task takes; more are spread.  A task sorts them and
#: often aggregates them too, at a few hundred bytes a row.
ROWS_PER_TASK = 500_000


def size_in_bytes(df: DataFrame) -> int:
    """Size of all rows: the bytes of their texts, and 16 more for every value."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long")
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.agg(F.sum(sum(texts, F.lit(16 * len(df.columns)).cast("long")))).first()[0] or 0


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size is small."""
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Values of ``key``, NULL included, with more rows than one task should
    take, as ``hot`` and the number of tasks to spread them over, ``salts``.

    Counted over all rows.  There is at most one value per ``rows_per_task`` rows.
    """
    tasks = F.ceil(F.col("count") / rows_per_task).cast("int")
    return (df.groupBy(F.col(key).alias("hot")).count().where(F.col("count") > rows_per_task)
            .select("hot", tasks.alias("salts")))


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                rows_per_task: int = ROWS_PER_TASK, salt_source: Sequence[str] = (),
                how: str = "left", condition: Column | None = None,
                counted: DataFrame | None = None) -> DataFrame:
    """Equi-join that spreads the left rows of hot keys over several tasks.

    Left rows with a hot key get a salt from a hash of ``salt_source`` (all
    columns by default), so a task that runs again deals them alike; right
    rows with a hot key are copied once per salt, so every left row still
    meets every matching right row exactly once.  Left rows without a key
    match nothing and are spread in the same way.  ``how`` is ``left`` or
    ``inner``.  The result has the columns of both sides.

    Keys are counted once, in ``left`` or, where that is costly to build, in
    ``counted``, a table with about the same rows per key.
    """
    found = hot_keys(left if counted is None else counted, left_key, rows_per_task)
    # One row per ``rows_per_task`` rows at most; both sides use it.
    hot = F.broadcast(left.sparkSession.createDataFrame(found.collect(), found.schema))
    salt = F.pmod(F.xxhash64(*(salt_source or left.columns)), F.col("salts")).cast("int")
    dealt = left.join(hot, left[left_key].eqNullSafe(hot["hot"]), "left").select(
        *left.columns, F.coalesce(salt, F.lit(0)).alias("_salt_l"))
    copies = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
    copied = right.join(hot, right[right_key] == hot["hot"], "left").select(
        *right.columns, F.explode(copies).alias("_salt_r"))
    on = (F.col(left_key) == F.col(right_key)) & (F.col("_salt_l") == F.col("_salt_r"))
    return dealt.join(copied, on if condition is None else on & condition, how).drop("_salt_l", "_salt_r")


def dimension_join(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, salt_source: Sequence[str],
                   counted: DataFrame, broadcast_bytes: int = BROADCAST_MAX_BYTES,
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Left join to a dimension: broadcast when its measured size is small,
    otherwise a shuffle join that spreads the lines of hot keys, such as a
    wholesale account, a best-selling product or no key at all."""
    if size_in_bytes(dim) <= broadcast_bytes:
        return left.join(F.broadcast(dim), left[left_key] == dim[dim_key], "left")
    return salted_join(left, dim, left_key, dim_key, rows_per_task, salt_source, counted=counted)

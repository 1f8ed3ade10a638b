"""Generic cleansing operators.

Each takes column names, so it works on any table; the silver jobs bind
them to the six feeds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import columns as C


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL key, then keep the winning row per key.

    The winner has the greatest ``order_by`` tuple, NULL lowest in every
    position; the remaining columns break any further tie.  Implemented as
    a ``max`` over a struct, which Spark aggregates partially on the map
    side, so a key holding a large share of rows never lands whole in one
    task (a window would sort the whole group in one partition).
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = list(order_by) + rest
    winner = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_w")
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    src = df.where(cond) if cond is not None else df
    out = src.groupBy(*keys).agg(winner)
    return out.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c)
                        for c in df.columns])


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces (only spaces) from ``cols``."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def map_codes(df: DataFrame, col: str, mapping: Mapping[str, str],
              default: str | None) -> DataFrame:
    """Decode a closed code list on ``upper(trim(col))``; else ``default``."""
    return df.withColumn(col, C.decode(col, mapping, default))


def normalize_aliases(df: DataFrame, col: str, aliases: Mapping[str, str],
                      blank: str = "n/a") -> DataFrame:
    return df.withColumn(col, C.normalize_aliases(col, aliases, blank))


def split_key(df: DataFrame, col: str, head_len: int, head_col: str,
              tail_start: int, head_sep: tuple[str, str] = ("-", "_")) -> DataFrame:
    """Split a fixed-width key: ``head_col`` gets characters 1..head_len with
    ``head_sep[0]`` replaced by ``head_sep[1]``; ``col`` keeps the tail from
    character ``tail_start``."""
    raw = F.col(col)
    return df.withColumns({
        head_col: F.replace(F.substring(raw, 1, head_len), F.lit(head_sep[0]),
                            F.lit(head_sep[1])),
        col: F.substring(raw, tail_start, 2_147_483_647),
    })


def strip_key_prefix(df: DataFrame, col: str, prefix: str = "NAS") -> DataFrame:
    return df.withColumn(col, C.strip_prefix(col, prefix))


def strip_key_separators(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    return df.withColumn(col, C.remove_all(col, sep))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with defaults, keeping each column's declared type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)).cast(types[c])
                           for c, v in defaults.items()})


def close_versions(df: DataFrame, keys: Sequence[str], start: str, end: str,
                   tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Derive each version's end as the next version's start minus one day.

    Versions of a key are ordered by ``start`` (NULL first) and then the
    tie-breakers; the last version gets a NULL end.  The delivered end is
    discarded.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first(),
                                          *[F.col(t).asc_nulls_first() for t in tie_breakers])
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def parse_compact_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: C.parse_compact_date(c) for c in cols})


def null_future_dates(df: DataFrame, cols: Sequence[str], as_of: dt.date) -> DataFrame:
    return df.withColumns({c: C.null_after(c, as_of) for c in cols})


def reconcile_amounts(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Repair the line amount and back-fill the unit price.

    Both outputs read the raw inputs (one projection, not two chained
    steps).  Amount: ``quantity * |price|`` truncated to an integer when
    both are present, else the raw amount when positive, else NULL.
    Price: the raw price when positive, else ``amount div quantity`` as
    integers (NULL for a NULL part or a zero quantity).  A value too large
    for its column becomes NULL, so one bad line can't stop a load.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    types = dict(df.dtypes)
    new_amount = (F.when(q.isNotNull() & p.isNotNull(), (q * F.abs(p)).try_cast(types[amount]))
                  .when(a > 0, a))
    new_price = F.when(p > 0, p).otherwise(C.int_div(a, q).try_cast(types[price]))
    return df.withColumns({amount: new_amount, price: new_price})


def stamp_load(df: DataFrame, loaded_at: dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the load time as a TIMESTAMP_NTZ audit column."""
    # Written as text: a datetime literal would pass through the local time zone.
    return df.withColumn(col, F.lit(loaded_at.isoformat(sep=" ")).cast(T.TimestampNTZType()))


def contract_violations(df: DataFrame, required: Sequence[str],
                        max_lengths: Mapping[str, int]) -> list[Column]:
    """Aggregate expressions counting rule breaks, one per (column, rule),
    aliased ``column|rule``; all are computed in one scan."""
    exprs = [F.count_if(F.col(c).isNull()).alias(f"{c}|required") for c in required]
    exprs += [F.count_if(F.char_length(F.col(c)) > n).alias(f"{c}|max_length")
              for c, n in max_lengths.items()]
    return exprs

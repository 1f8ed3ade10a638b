"""Column expressions with the warehouse's exact semantics.

All of these return Spark ``Column`` objects built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: ColumnLike) -> Column:
    """Join form of a text key: case and trailing spaces are ignored."""
    return F.upper(F.rtrim(col(c)))


def int_div(a: ColumnLike, b: ColumnLike) -> Column:
    """Integer division truncating toward zero; NULL for a zero divisor."""
    return F.call_function("div", col(a), F.nullif(col(b), F.lit(0)))


def months_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February is one month, unlike ``months_between``.
    """
    s, e = col(start), col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def month_start(d: ColumnLike) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(col(d), "month")


def parse_compact_date(c: ColumnLike) -> Column:
    """``yyyyMMdd`` text to a date; anything else is NULL.

    Trailing spaces are removed first.  Text that is not exactly eight
    digits (``0``, 6/7/9 characters, letters) or not a real calendar date
    (``20230230``, ``00000000``) gives NULL instead of failing.
    """
    s = F.rtrim(col(c))
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def decode(c: ColumnLike, mapping: Mapping[str, str], default: str | None) -> Column:
    """Look ``upper(trim(c))`` up in a closed code list; else ``default``."""
    key = F.upper(F.trim(col(c)))
    out = None
    for label in dict.fromkeys(mapping.values()):
        codes = [k for k, v in mapping.items() if v == label]
        cond = key.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def normalize_aliases(c: ColumnLike, aliases: Mapping[str, str],
                      blank: str = "n/a") -> Column:
    """Open list: known aliases become their name, blank/NULL ``blank``,
    every other value is kept trimmed in its own case."""
    trimmed = F.trim(col(c))
    key = F.upper(trimmed)
    out = F.when(col(c).isNull() | (trimmed == ""), F.lit(blank))
    for label in dict.fromkeys(aliases.values()):
        codes = [k for k, v in aliases.items() if v == label]
        out = out.when(key.isin(*codes), F.lit(label))
    return out.otherwise(trimmed)


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any case) if present."""
    c = col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == prefix.upper(),
                  F.substring(c, n + 1, 2_147_483_647)).otherwise(c)


def remove_all(c: ColumnLike, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def null_after(c: ColumnLike, limit) -> Column:
    """NULL when the value is after ``limit``; ``limit`` itself is kept."""
    c = col(c)
    return F.when(c <= F.lit(limit), c)


def concat_nullsafe(*parts: ColumnLike) -> Column:
    """Concatenate, treating NULL parts as empty strings."""
    return F.concat(*[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def band(value: ColumnLike, edges: Sequence[tuple[object, str]], otherwise: str,
         inclusive: bool = True) -> Column:
    """First matching band: ``value <= edge`` (or ``<``) gives its label."""
    v = col(value)
    out = None
    for edge, label in edges:
        cond = (v <= F.lit(edge)) if inclusive else (v < F.lit(edge))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(otherwise)) if out is not None else F.lit(otherwise)


def round_half_away_ratio(num: ColumnLike, den: ColumnLike, places: int) -> Column:
    """``num / den`` rounded half away from zero, computed exactly.

    Works in 38-digit decimal integer arithmetic, so no binary floating
    point or intermediate rounding can move a value across a half.  Returns
    ``decimal(38, places)``; NULL when either input is NULL or ``den`` is 0.
    """
    scale = 10 ** places
    n = F.abs(col(num).cast(T.DecimalType(38, 0))) * F.lit(scale)
    d = F.abs(col(den).cast(T.DecimalType(38, 0)))
    d = F.nullif(d, F.lit(0).cast(T.DecimalType(38, 0)))
    q = F.call_function("div", n, d)
    r = n % d
    q = F.when(r * 2 >= d, q + 1).otherwise(q)
    sign = F.signum(col(num)) * F.signum(col(den))
    scaled = (q * F.when(sign < 0, F.lit(-1)).otherwise(F.lit(1))).cast(T.DecimalType(38, 0))
    return (scaled / F.lit(scale)).cast(T.DecimalType(38, places))


def exact_mean(total: ColumnLike, count: ColumnLike, scale: int) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places,
    exactly, for a decimal ``total`` with at most ``scale`` decimals."""
    units = (col(total) * F.lit(10 ** scale)).cast(T.DecimalType(38, 0))
    whole = round_half_away_ratio(units, count, 0)
    return (whole / F.lit(10 ** scale)).cast(T.DecimalType(38, scale))


def strip_trailing_zeros(c: ColumnLike) -> Column:
    """Decimal text without trailing zeros or a trailing point."""
    return F.regexp_replace(col(c).cast("string"), r"\.?0+$", "")


def percent_text(part: ColumnLike, whole: ColumnLike, places: int = 2) -> Column:
    """``100 * part / whole`` as text like ``98.52%``, ``1.4%`` or ``100%``.

    NULL when ``whole`` is 0 or NULL; ``'%'`` alone when ``part`` is NULL.
    """
    value = round_half_away_ratio(col(part).cast(T.DecimalType(38, 0)) * F.lit(100),
                                  whole, places)
    text = F.concat(F.coalesce(strip_trailing_zeros(value), F.lit("")), F.lit("%"))
    w = col(whole)
    return F.when(w.isNull() | (w == 0), F.lit(None).cast("string")).otherwise(text)


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """Float ratio; NULL when the denominator is 0 or NULL."""
    d = col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        col(num).cast("double") / d)


def null_safe_struct(cols: Iterable[ColumnLike], prefix: str = "k") -> Column:
    """A struct of the given columns with positional field names, used to
    compare or aggregate whole sort keys at once (NULL fields sort lowest)."""
    return F.struct(*[col(c).alias(f"{prefix}{i}") for i, c in enumerate(cols)])

"""Reversible line deduplication.

An exact table counts how often each document holds each line.  Cuckoo
filters, one per shard of line keys, hold the keys found in many documents.
Adding or deleting documents changes both, so a line comes back when the
documents that made it common are gone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.llm.cuckoo import CuckooFilter
from starloom.llm.tables import stored, utf8, with_key

KEYS_PER_SHARD = 100_000
#: Filters are sent to the tasks up to this many bytes together; beyond it
#: every line is checked against the exact table.
SENT_FILTER_BYTES = 32 << 20


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer blanks and ASCII case; none for a short line."""
    line = line.strip().lower()
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype="<u8")[::2]


def _shard_of(key: bytes, shards: int) -> int:
    return int.from_bytes(key[8:12], "little") % shards


def line_keys(text: Column, min_chars: int, filters: dict[int, bytes] | None = None, shards: int = 1) -> Column:
    """The key of each line of a text, in order.  Short lines have none, nor
    do lines that the filters, if given, don't hold."""

    @F.pandas_udf("array<binary>")
    def of(texts: pd.Series) -> pd.Series:
        found = [[line_key(line, min_chars) for line in (t or b"").split(b"\n")] for t in texts]
        if filters is not None:
            keys = {k for row in found for k in row if k}
            held = set()
            for shard in {_shard_of(k, shards) for k in keys} & filters.keys():
                own = [k for k in keys if _shard_of(k, shards) == shard]
                held.update(k for k, yes in zip(own, CuckooFilter(filters[shard]).contains(_hashes(own))) if yes)
            found = [[k if k in held else None for k in row] for row in found]
        return pd.Series(found)

    return of(utf8(text))


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines.

    ``parts``: stored tables of ``key``, ``doc`` (named, id) and ``refs``, the
    lines that a batch of documents added or, if negative, took away.
    ``common``: stored ``key`` and ``last`` document of the lines that at least
    ``min_docs`` documents hold.  ``filters``: stored ``shard``, ``seats``, over
    the keys of ``common``.
    """

    parts: tuple[DataFrame, ...]
    common: DataFrame | None = None
    filters: DataFrame | None = None
    shards: int = 1
    min_docs: int = 3
    min_chars: int = 20
    id_col: str = "doc_id"
    text_col: str = "text"

    def _lines(self, docs: DataFrame, sign: int) -> DataFrame:
        keyed = with_key(docs, self.id_col, self.text_col)
        lines = keyed.select(
            F.struct(F.col("row")[self.id_col].isNotNull().alias("named"), "id").alias("doc"),
            F.explode(line_keys(F.col("row")[self.text_col], self.min_chars)).alias("key")).where("key is not null")
        return stored(lines.groupBy("key", "doc").agg((F.count("*") * sign).alias("refs")))

    def _common(self) -> DataFrame:
        refs = reduce(DataFrame.union, self.parts)
        if len(self.parts) > 1:
            refs = refs.groupBy("key", "doc").agg(F.sum("refs").alias("refs")).where("refs > 0")
        return (refs.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc").alias("last"))
                .where(F.col("docs") >= self.min_docs).select("key", "last"))

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` added."""
        return self._changed(self._lines(docs, 1))

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index without the lines of ``docs``, which must have been inserted before."""
        return self._changed(self._lines(docs, -1))

    def _changed(self, part: DataFrame) -> LineIndex:
        after = replace(self, parts=(*self.parts, part))
        now = stored(after._common())
        new, gone = now.select("key"), None
        if self.common is None:
            after = replace(after, shards=now.count() // KEYS_PER_SHARD + 1)
        else:
            new, gone = new.join(self.common, "key", "left_anti"), self.common.join(now, "key", "left_anti").select("key")
        change = new.withColumn("joins", F.lit(True))
        if gone is not None:
            change = change.union(gone.withColumn("joins", F.lit(False)))
        return replace(after, common=now, filters=stored(_updated(self.filters, change, after.shards)))

    def sent_filters(self) -> dict[int, bytes] | None:
        size = self.filters.agg(F.sum(F.length("seats"))).first()[0] or 0
        if size > SENT_FILTER_BYTES:
            return None
        return {r["shard"]: bytes(r["seats"]) for r in self.filters.collect()}

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop common lines from every document but the last that holds them.

        Returns ``row`` (the input columns), ``text`` (the kept lines),
        ``n_lines`` and ``n_dropped``.  Null and empty texts are one empty
        line.  Rows that repeat a document id count as one document, and a
        document without an id comes before all others.  The filters sort out
        nearly all lines before the shuffle; the exact table decides on the rest.
        """
        keyed = with_key(docs, self.id_col, self.text_col)
        text = F.col("row")[self.text_col]
        maybe = keyed.select("id", "tag", F.posexplode(
            line_keys(text, self.min_chars, self.sent_filters(), self.shards)).alias("line", "key")).where("key is not null")
        drops = (maybe.join(self.common, "key").where(F.col("id") != F.col("last.id"))
                 .groupBy("id", "tag").agg(F.collect_set("line").alias("drops")))
        joined = keyed.join(drops, ["id", "tag"], "left")
        whole = F.coalesce(text, F.lit(""))
        n_lines = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
        return joined.select(
            "row", _without(whole, F.col("drops")).alias("text"), n_lines.cast("long").alias("n_lines"),
            F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, drops: pd.Series) -> pd.Series:
    def kept(text, gone):
        if gone is None:
            return text
        gone = set(gone)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([kept(t, d) for t, d in zip(texts, drops)], dtype=object)


def _updated(filters: DataFrame | None, change: DataFrame, shards: int) -> DataFrame:
    """Apply key changes to the filter of each shard; a shard has about
    ``KEYS_PER_SHARD`` keys, however many there are in all."""
    schema = "shard int, seats binary"
    shard = F.pandas_udf(lambda keys: keys.map(lambda k: _shard_of(k, shards)).astype("int32"), "int")

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter(old["seats"].iloc[0] if len(old) else None)
        for joins, act in ((False, held.remove), (True, held.add)):
            keys = new.loc[new["joins"] == joins, "key"].tolist()
            act(_hashes(keys))
        at = (old if len(old) else new)["shard"].iloc[0]
        return pd.DataFrame({"shard": [at], "seats": [held.to_bytes()]})

    if filters is None:
        filters = change.sparkSession.createDataFrame([], schema)
    return (filters.groupBy("shard").cogroup(change.withColumn("shard", shard("key")).groupBy("shard"))
            .applyInPandas(update, schema))


def index_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """Index the lines of at least ``min_chars`` characters of a corpus."""
    return LineIndex((), min_docs=min_docs, min_chars=min_chars, id_col=id_col, text_col=text_col).insert(docs)

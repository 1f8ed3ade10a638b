"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A set of bit masks is built so that any two fingerprints within the radius
agree on all bits of at least one mask: every close pair meets in some table,
none is left to chance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.tables import stored, utf8, with_key

_BITS = 64


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of one text: bit i is set if more than half of the hashes of
    its word shingles set it.  A text without words has fingerprint zero."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    last = ends[-n:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())], dtype="<u8")
    votes = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, n, 1 << 16):  # 4 MB of bits at a time, however long the text
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(utf8(text))


def _signed(bits: int) -> int:
    return bits - (1 << _BITS) if bits >> (_BITS - 1) else bits


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all left out by one mask.

    Every position gets a non-zero vector of ``radius + 1`` bits, and mask v
    keeps the positions whose vector has odd overlap with v.  Any ``radius``
    vectors leave a non-zero v orthogonal to all of them.
    """
    count = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(_BITS) if ((i % count + 1) & v).bit_count() % 2)
            for v in range(1, count + 1)]


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Link distinct fingerprints (column ``fingerprint``) within an even ``radius``.

    Returns ``a``, ``b`` links whose components equal those of all close
    pairs.  Within a bucket, two fingerprints are within the radius exactly if
    flipping half as many bits of each can give the same value.  Members are
    grouped by these values, and each links only to the smallest of its
    group.  A group holds at most one fingerprint per flip, so neither large
    buckets nor large groups of copies are ever compared pair by pair.
    """
    if radius < 0 or radius % 2:
        raise ValueError("radius must be even")
    tables = []
    for number, mask in enumerate(covering_masks(radius)):
        free = [1 << i for i in range(_BITS) if not mask >> i & 1]
        flips = [sum(c) for k in range(radius // 2 + 1) for c in combinations(free, k)]
        tables.append(F.struct(F.lit(number).alias("number"), F.lit(_signed(mask)).alias("mask"),
                               F.lit([_signed(f) for f in flips]).cast("array<long>").alias("flips")))
    dealt = prints.select("fingerprint", F.explode(F.array(*tables)).alias("t")).select(
        "fingerprint", F.col("t.number").alias("number"),
        F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("bucket"))
    shared = dealt.groupBy("number", "bucket").count().where("count > 1").drop("count")
    flips = F.element_at(F.array(*[t["flips"] for t in tables]), F.col("number") + 1)
    met = dealt.join(shared, ["number", "bucket"]).select(
        "fingerprint", "number", F.explode(flips).alias("flip")).select(
        "fingerprint", "number", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    groups = met.groupBy("number", "value").agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1")
    return groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` bits.

    Returns per input row ``id`` and ``tag`` (see ``with_key``), ``doc_id``,
    ``fingerprint`` and ``first``, the key of the group's first document:
    the one with the smallest id, documents without an id last.  Null and
    empty texts have fingerprint zero and are linked like any other.
    Only (bit mask, fingerprint) rows are shuffled, one per distinct
    fingerprint, so exact copies cost nothing beyond one pre-aggregation.
    """
    keyed = with_key(docs, id_col, text_col)
    prints = stored(keyed.select(
        "id", "tag", F.col("row")[id_col].cast("long").alias("doc_id"),
        fingerprint_column(F.col("row")[text_col], shingle).alias("fingerprint")))
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "id", "tag")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(lowest))
    labels = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    groups = grouped.groupBy("label").agg(F.min("first").alias("first"))
    member = grouped.select("fingerprint", "label").join(groups, "label").select("fingerprint", "first")
    return prints.join(member, "fingerprint").select("id", "tag", "doc_id", "fingerprint", "first")


def keep_first_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, reduced to one document of each near-duplicate group.

    Of rows that repeat the kept document's id and text, one stays.
    """
    found = near_duplicates(docs, shingle, radius, id_col, text_col)
    kept = found.where((F.col("id") == F.col("first.id")) & (F.col("tag") == F.col("first.tag"))).select("id", "tag").distinct()
    return (with_key(docs, id_col, text_col).join(kept, ["id", "tag"])
            .dropDuplicates(["id", "tag"]).select("row.*"))

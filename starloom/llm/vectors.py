"""Near-duplicate vectors by cross-polytope hashing.

A fast random rotation (signs and Hadamard transforms) takes each vector near
some coordinate axis; vectors with a small angle mostly reach the same axis.
A table joins several such hashes into a bucket, and probes also put a vector
into the buckets it just missed.  Vectors that share a bucket are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.tables import stored

#: Vectors compared at once; larger buckets are split into parts of this size.
PART = 1000
_PAIRS = 200_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to length one without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    size, step = x.shape[1], 1
    while step < size:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, size)
        step *= 2
    return x


@dataclass(frozen=True)
class CrossPolytope:
    """``tables`` tables of ``hashes`` rotations each; a vector lies in one bucket
    per table and in one more for each hash, with its second nearest axis there."""

    tables: int
    hashes: int
    seed: int = 11

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Bucket numbers by vector, table and probe."""
        n, width = units.shape
        size = 1 << max(1, (width - 1).bit_length())
        padded = np.zeros((n, size))
        padded[:, :width] = units
        signs = np.random.default_rng([self.seed, size]).choice([-1.0, 1.0], (self.tables, self.hashes, 3, size))
        out = np.empty((n, self.tables, self.hashes + 1), dtype=np.int64)
        rows = np.arange(n)
        for t in range(self.tables):
            near = np.empty((2, self.hashes, n), dtype=np.uint64)
            for h in range(self.hashes):
                x = padded
                for sign in signs[t, h]:
                    x = hadamard(x * sign)
                far = np.abs(x)
                for k in range(2):
                    axis = far.argmax(axis=1)
                    near[k, h] = axis * 2 + (x[rows, axis] < 0)
                    far[rows, axis] = -1
            for probe in range(self.hashes + 1):
                key = np.full(n, t * 1_000_003 + width, dtype=np.uint64)
                for h in range(self.hashes):
                    key = (key ^ near[int(h == probe - 1), h]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                out[:, t, probe] = key.view(np.int64)
        return out


def _first_meeting(left: np.ndarray, right: np.ndarray, bucket: int) -> np.ndarray:
    """Whether ``bucket`` is the first that the two vectors of each pair share."""
    n, tables, probes = left.shape
    done, first = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    for t in range(tables):
        lowest = np.full(n, np.iinfo(np.int64).max)
        for a in range(probes):
            for b in range(probes):
                same = left[:, t, a] == right[:, t, b]
                lowest[same] = np.minimum(lowest[same], left[same, t, a])
        found = lowest < np.iinfo(np.int64).max
        first |= ~done & found & (lowest == bucket)
        done |= found
    return first


def _compared(group: pd.DataFrame, hashing: CrossPolytope, threshold: float) -> pd.DataFrame:
    """Links inside one bucket, or between two parts of it.

    Returns per linked vector the number of links that no earlier bucket
    counted, and ``root``: the smallest vector it reaches here.
    """
    units = unit(np.array(group["vector"].tolist(), dtype=np.float64))
    bucket, low, high = (int(group[c].iloc[0]) for c in ("bucket", "low", "high"))
    close = units @ units.T >= threshold
    if low != high:
        part = group["part"].to_numpy()
        close &= part[:, None] != part
    a, b = np.nonzero(np.triu(close, 1))
    if not len(a):
        return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
    keys, copies = hashing.buckets(units), group["copies"].to_numpy()
    links = np.zeros(len(group), dtype=np.int64)
    for at in range(0, len(a), _PAIRS):
        x, y = a[at:at + _PAIRS], b[at:at + _PAIRS]
        new = _first_meeting(keys[x], keys[y], bucket)
        np.add.at(links, x[new], copies[y[new]])
        np.add.at(links, y[new], copies[x[new]])
    nodes = group["node"].to_numpy()
    root = nodes.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    linked = np.union1d(a, b)
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": root[linked]})


def _links(distinct: DataFrame, hashing: CrossPolytope, threshold: float) -> DataFrame:
    """Compare the vectors of each bucket.  A bucket of m vectors is split into
    parts, and every pair of parts is a group of its own, so no task holds a whole
    large bucket and no pair leaves the task that compares it."""
    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                keys = hashing.buckets(unit(np.array(rows["vector"].tolist(), dtype=np.float64))).reshape(len(rows), -1)
                found = pd.DataFrame({"bucket": keys.ravel(), "node": np.repeat(rows["node"].to_numpy(), keys.shape[1])})
                yield found.drop_duplicates()

    members = stored(distinct.select("node", "vector").mapInPandas(dealt, "bucket long, node long"))
    shared = members.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node", "bucket"), F.col("parts")).cast("int")
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    grouped = (members.join(shared, "bucket").withColumn("part", part).withColumn("other", other)
               .select("bucket", "node", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rows[["bucket", "low", "high"]].to_numpy()
            ends = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            starts = np.concatenate(([0], ends))
            for start, end in zip(starts, ends):
                yield _compared(rows.iloc[start:end], hashing, threshold)
            rest = rows.iloc[starts[-1]:]
        if rest is not None and len(rest):
            yield _compared(rest, hashing, threshold)

    keys = ["bucket", "low", "high"]
    return (grouped.join(distinct.select("node", "vector", "copies"), "node").repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "part", "node", "copies", "vector").mapInPandas(compare, "node long, links long, root long"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.95,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors linked by a cosine of at least ``threshold``.

    Returns per input row ``vec_id``, ``n_links`` (other rows linked to it)
    and ``component_id`` (smallest id reachable over links).  Cosines are taken
    in double precision, so no link is below the threshold; about one link in
    300 at a cosine of 0.95 is missed, fewer above.  Equal vectors are handled
    as one.  Vectors that are null, zero, empty or hold null or non-finite
    components link with nothing, nor do vectors of different lengths.

    The number of hashes per table grows with the logarithm of the number of
    vectors, which keeps buckets small, and the number of tables with it.
    """
    value = F.col(vector_col)
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0),
        F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, value).alias("vector")).withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    hashes = 3
    while (2 * (width or 1)) ** hashes < count and hashes < 16:
        hashes += 1
    found = stored(_links(distinct, CrossPolytope(2 * hashes, hashes), threshold).groupBy("node", "root").agg(
        F.sum("links").alias("links")))
    labels = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = distinct.select("node", "copies", "first").join(links, "node", "left").join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"), "first",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    groups = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    member = grouped.join(groups, "label").select("node", "n_links", "component_id")
    return rows.join(member, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))

"""Nearest vectors by largest inner product, through multi-index hashing.

Vectors become binary codes: the signs after rotations that are learned from a
sample so that the signs keep as much of the vectors as they can.  A code is
split into bytes, and every byte has an index of its own.  Two codes within
some number of differing bits must agree closely in one of the bytes, so
probing each index around the query's byte finds every code within that
radius.  Vectors found in this way are ranked by their exact inner product.

The radius is measured: for a sample of queries the true nearest vectors are
looked up among all rows, and the radius takes in all but a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored

#: Rows of the sample that the rotations are learned from, and queries that the radius is measured with.
SAMPLE_ROWS, SAMPLE_QUERIES = 5000, 100
#: Components of the candidates, and of the queries, that a task compares at once.
BLOCK_VALUES = 640_000
_BYTES = np.arange(256, dtype=np.uint8)
_DISTANCE = np.bitwise_count(_BYTES[:, None] ^ _BYTES)


@dataclass(frozen=True)
class BinaryCodes:
    """Codes of ``bits`` rotated directions for vectors of one length.

    Candidates are shifted by ``mean`` and given one more component that makes
    them equally long, after which the largest inner product is the smallest
    angle.  Queries are taken as they are.
    """

    mean: np.ndarray
    longest: float
    directions: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, longest: float, bits: int = 256, rounds: int = 20, seed: int = 5) -> BinaryCodes:
        """Turn random rotations until their signs lie close to the sample."""
        mean = sample.mean(axis=0)
        longest = longest + float(np.linalg.norm(mean))
        plain = cls(mean, longest, np.empty(0))
        points = plain._lengthened(sample)
        points /= np.linalg.norm(points, axis=1, keepdims=True) + (longest == 0)
        width = points.shape[1]
        rng, found = np.random.default_rng(seed), []
        for _ in range(-(-bits // width)):
            rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
            for _ in range(rounds):
                u, _, v = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
                rotation = u @ v
            found.append(rotation)
        return cls(mean, longest, np.concatenate(found, axis=1)[:, :bits])

    def _lengthened(self, vectors: np.ndarray) -> np.ndarray:
        moved = vectors - self.mean
        rest = self.longest ** 2 - np.einsum("ij,ij->i", moved, moved)
        return np.column_stack([moved, np.sqrt(np.maximum(rest, 0))])

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Code bytes of vectors that are searched."""
        return np.packbits(self._lengthened(vectors) @ self.directions > 0, axis=1)

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Code bytes of vectors that are searched for."""
        return np.packbits(vectors @ self.directions[:-1] > 0, axis=1)


class ByteIndex:
    """One index per code byte: the codes ordered by that byte, and where each value begins."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").astype(np.int32)
        self.ends = np.cumsum([np.bincount(column, minlength=256) for column in codes.T], axis=1)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits.

        With ``radius = near * bytes + rest``, such a code lies within ``near``
        bits in one of the first ``rest + 1`` bytes or within ``near - 1`` in
        another one; otherwise its bytes would add up to more.
        """
        near, rest = divmod(radius, len(code))
        found = np.zeros(len(self.codes), dtype=bool)
        for place, value in enumerate(code):
            limit = near if place <= rest else near - 1
            if limit < 0:
                break
            probes = np.flatnonzero(_DISTANCE[value] <= limit)
            ends = self.ends[place]
            starts = np.where(probes > 0, ends[probes - 1], 0)
            sizes = ends[probes] - starts
            first = np.cumsum(sizes) - sizes
            found[self.order[np.repeat(starts - first, sizes) + np.arange(sizes.sum()), place]] = True
        at = np.flatnonzero(found)
        return at[np.bitwise_count(self.codes[at] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def _best(query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the ``k`` nearest vectors, ties by id.
    Each product is summed alike, so equal vectors have equal scores."""
    score = (vectors * query).sum(axis=1)
    others = np.flatnonzero(ids != query_id)
    if len(others) > k:
        others = others[score[others] >= np.partition(score[others], -k)[-k]]
    others = others[np.lexsort((ids[others], -score[others]))[:k]]
    return others, score[others]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _true_distances(rows: DataFrame, codes: BinaryCodes, ids: np.ndarray, queries: np.ndarray, k: int) -> list[int]:
    """Differing bits between sample queries and their true nearest vectors among all rows."""
    query_codes = codes.queries(queries)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            vectors, row_ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            row_codes = codes.candidates(vectors)
            for number, query in enumerate(queries):
                best, score = _best(query, ids[number], row_ids, vectors, k)
                bits = np.bitwise_count(row_codes[best] ^ query_codes[number]).sum(axis=1, dtype=np.int64)
                yield pd.DataFrame({"query": number, "score": score, "bits": bits})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    nearest = (rows.mapInPandas(scan, "query long, score double, bits long")
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return [r["bits"] for r in nearest.select("bits").collect()]


def _search(rows: DataFrame, queries: DataFrame, codes: BinaryCodes, radius: int, k: int) -> DataFrame:
    """Search blocks of queries in blocks of rows, and keep the best of all blocks."""
    size = max(1, BLOCK_VALUES // len(codes.mean))
    row_blocks, query_blocks = rows.count() // size + 1, queries.count() // size + 1
    cells = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    columns = ["row_block", "query_block", "asked", "vec_id", "vector"]
    dealt = rows.select(own(row_blocks).alias("row_block"), cells(query_blocks).alias("query_block"),
                        F.lit(False).alias("asked"), "vec_id", "vector").unionByName(
        queries.select(cells(row_blocks).alias("row_block"), own(query_blocks).alias("query_block"),
                       F.lit(True).alias("asked"), "vec_id", "vector"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        asked = cell["asked"].to_numpy(dtype=bool)
        ids, vectors = cell["vec_id"].to_numpy(), _matrix(cell["vector"])
        row_ids, row_vectors = ids[~asked], vectors[~asked]
        index = ByteIndex(codes.candidates(row_vectors))
        found = []
        for query_id, query, code in zip(ids[asked], vectors[asked], codes.queries(vectors[asked])):
            near = index.within(code, radius)
            best, score = _best(query, query_id, row_ids[near], row_vectors[near], k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": row_ids[near][best], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.select(*columns).groupBy("row_block", "query_block")
            .applyInPandas(compare, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.97,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id, and a query never
    finds its own id.  With ``k`` candidates or fewer, all are returned.

    All rows are indexed and every code within the measured radius is ranked.
    ``recall`` is the share of true nearest vectors that the radius takes in on
    the sample queries.  A query with fewer than ``k`` codes within the radius
    is compared with all rows.

    Vectors that are null, empty, zero or hold null or non-finite components, and
    rows without an id, take no part.  Shorter vectors count as filled up with
    zeros.  Rows that share an id are candidates of their own, and as queries
    they are answered together.
    """
    value = F.transform(vector_col, lambda x: x.cast("double"))
    usable = stored(vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    width, longest = usable.agg(F.max(F.size("vector")), F.max(norm)).first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not width:
        return empty
    rows = usable.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))).alias("vector"), "asked")
    asked = rows.where("asked").select("vec_id", "vector")
    drawn = F.xxhash64("vec_id", F.lit("sample"))
    sample = _matrix(pd.Series([r["vector"] for r in rows.orderBy(drawn).limit(SAMPLE_ROWS).collect()]))
    trial = asked.orderBy(drawn).limit(SAMPLE_QUERIES).collect()
    if not trial:
        return empty
    codes = BinaryCodes.learn(sample, longest)
    bits = _true_distances(rows.select("vec_id", "vector"), codes, np.array([r["vec_id"] for r in trial]),
                           _matrix(pd.Series([r["vector"] for r in trial])), k)
    radius = int(np.quantile(bits, recall, method="higher")) if bits else 0
    found = stored(_search(rows, asked, codes, radius, k))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = stored(asked.join(full, "vec_id", "left_anti"))
    everything = _search(rows, rest, codes, codes.directions.shape[1], k)
    return found.join(rest.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(everything)

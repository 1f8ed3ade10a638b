"""Mix sources to target weights with exact quotas per output shard.

The words of a source form a stream of equal blocks.  The blocks that each
source owes are split between the two halves of the output shards by a
multivariate hypergeometric draw, each half again between its halves, down to
single shards.  A shard then takes its own run of each source's permuted
blocks and shuffles them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored, utf8, with_key

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
_BIN_ROWS = 1_000
_WORD = re.compile(rb"[^ \t-\r]+")


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; 0 for null."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.split()) if t else 0 for t in texts], dtype="int64")

    return of(utf8(text))


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a full source can't take is shared again among the others.
    """
    goal, target = float(sum(sizes)), [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size and weights[i] > 0]
    while open_:
        unit = goal / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            target[i] = float(most * sizes[i]) if full else weights[i] * unit
            goal -= target[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return target


@dataclass(frozen=True)
class Quota:
    """Blocks that one source owes: whole passes over its stream, then a part of one."""

    size: int
    words: int

    @property
    def blocks(self) -> int:
        return -(-self.size // BLOCK_WORDS)

    @property
    def slots(self) -> int:
        passes, rest = divmod(self.words, self.size) if self.size else (0, 0)
        return passes * self.blocks + -(-rest // BLOCK_WORDS)

    def blocks_at(self, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The block in each slot, and how many of its words are taken.

        Every pass permutes the full blocks anew and ends with the short one.
        The last slot takes just the words still missing.
        """
        passes, place = np.divmod(slots, self.blocks)
        full, block = self.size // BLOCK_WORDS, place.copy()
        for number in np.unique(passes):
            own = (passes == number) & (place < full)
            block[own] = permuted(place[own], full, seed + int(number))
        taken = np.full(len(slots), BLOCK_WORDS, dtype=np.int64)
        rest = self.words % self.size % BLOCK_WORDS if self.words % self.size else 0
        if rest:
            taken[slots == self.slots - 1] = rest
        return block, taken


def permuted(places: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a seeded permutation of ``range(size)`` sends each place.

    A Feistel network permutes the next power of four; places that land
    outside are sent on until they land inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, keys = np.uint64((1 << half) - 1), np.random.default_rng(seed).integers(1, 1 << 62, 4, dtype=np.uint64)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(7) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def draw(owed: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Multivariate hypergeometric draw of ``n`` blocks from the blocks owed.

    Above the range of numpy's sampler, each source's share is drawn from the
    normal distribution with the same mean and variance.
    """
    if owed.sum() < 1_000_000_000:
        return rng.multivariate_hypergeometric(owed, n, method="marginals")
    out, rest = np.zeros_like(owed), int(owed.sum())
    for i, own in enumerate(owed.tolist()):
        share = own / rest if rest else 0
        spread = (n * share * (1 - share) * (rest - n) / max(1, rest - 1)) ** 0.5
        out[i] = min(own, n, max(0, n - (rest - own), round(rng.normal(n * share, spread))))
        n, rest = n - int(out[i]), rest - own
    return out


def split_quotas(owed: np.ndarray, shards: int, wanted: range, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Walk the splitting tree; yield (shard, first slot, slots) by source for the wanted shards.

    Every node draws with its own seed, so any task finds the same tree.
    """
    todo = [(0, shards, np.zeros_like(owed), owed)]
    while todo:
        low, high, first, own = todo.pop()
        if high <= wanted.start or low >= wanted.stop:
            continue
        if high - low == 1:
            yield low, first, own
            continue
        middle = (low + high) // 2
        left = draw(own, int(own.sum()) * (middle - low) // (high - low), np.random.default_rng([seed, low, high]))
        todo += [(low, middle, first, left), (middle, high, first + left, own - left)]


def _stream(sized: DataFrame, rows: int, seed: int) -> DataFrame:
    """Line up the documents of each source in a random order; ``start`` is the
    place of a document's first word.

    Documents are dealt into bins of about 1,000, so no task orders a whole
    source; only the bins' sums are added up per source.
    """
    sized = sized.withColumn("bin", F.pmod(F.xxhash64("id", "tag", F.lit(seed)), F.lit(rows // _BIN_ROWS + 1)))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("held")).select(
        F.col("source").alias("of"), F.col("bin").alias("at"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bin").orderBy(F.xxhash64("tag", "id"), "id", "tag").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(bins, placed["source"].eqNullSafe(bins["of"]) & (placed["bin"] == bins["at"])).select(
        "id", "tag", "doc_id", "source", "size", (F.col("start") + F.col("base")).alias("start"))


@dataclass(frozen=True)
class Mix:
    """``documents``: ``id``, ``tag``, ``doc_id``, ``source``, ``size``, its ``start`` in
    the source's stream, and the source's ``number``, ``source_size`` and ``target``.
    ``pieces``: the stretches of documents to write, by ``shard`` and ``place`` in it,
    with ``number``, ``start``, ``first`` word and ``words``."""

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """``documents`` with the words ``taken`` from each, repeats counted."""
        sums = self.pieces.groupBy("number", "start").agg(F.sum("words").alias("taken"))
        held = self.documents.where("size > 0").join(sums, ["number", "start"], "left")
        return held.unionByName(self.documents.where("size = 0").withColumn("taken", F.lit(0).cast("long"))).fillna(0, ["taken"])


def mix(docs: DataFrame, weights: Sequence[float] | Mapping = (1, 2, 3), most: float = 3, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mix:
    """Plan a mix as large as the corpus, with the sources in the given weights.

    ``weights`` are given in turn to the sources in code point order, null
    last, or map source names to weights (0 if missing).  A source gives at most
    ``most`` times its words, so no document is repeated more often; the rest
    goes to the other sources.  Each source's words meet its target to the
    word: long documents may be cut where a block ends.  Null and empty texts
    have no words and are never drawn.  The same corpus gives the same mix.

    One row per source reaches the driver.  Block quotas, not rows, are drawn
    centrally, and no source or shard is gathered in one task.
    """
    keyed = with_key(docs, id_col, text_col)
    row = F.col("row")
    sized = stored(keyed.select("id", "tag", row[id_col].cast("long").alias("doc_id"),
                                row[source_col].cast("string").alias("source"), word_count(row[text_col]).alias("size")))
    totals = sorted(sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect(),
                    key=lambda r: (r["source"] is None, r["source"] or ""))
    names, sizes = [r["source"] for r in totals], [r["words"] for r in totals]
    given = ([weights.get(n, 0) for n in names] if isinstance(weights, Mapping)
             else [weights[i % len(weights)] for i in range(len(names))])
    targets = share_out(sizes, given, most)
    quotas = [Quota(size, round(target)) for size, target in zip(sizes, targets)]

    spark = docs.sparkSession
    sources = spark.createDataFrame(
        list(zip(range(len(names)), names, sizes, targets)), "number int, name string, source_size long, target double")
    lined = _stream(sized, sum(r["rows"] for r in totals), seed)
    documents = stored(lined.join(sources, lined["source"].eqNullSafe(sources["name"])).drop("name"))

    block = F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    slices = documents.where("size > 0").select("number", "start", "size", block.alias("block")).select(
        "number", "start", "block", (begin - F.col("start")).alias("first"), (begin - F.col("block") * BLOCK_WORDS).alias("inside"),
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("held"))
    left = F.least("held", F.col("take") - F.col("inside"))
    pieces = _blocks(spark, quotas, seed).join(slices, ["number", "block"]).select(
        "shard", "place", "number", "start", "first", left.alias("words")).where("words > 0")
    return Mix(documents, pieces)


def _blocks(spark, quotas: list[Quota], seed: int) -> DataFrame:
    """The blocks of every shard in their shuffled order, with the words to take of each."""
    owed = np.array([q.slots for q in quotas], dtype=np.int64)
    shards = int(owed.sum()) // SHARD_BLOCKS + 1

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, first, own in split_quotas(owed, shards, range(batch["id"].min(), batch["id"].max() + 1), seed):
                parts = []
                for number in np.flatnonzero(own):
                    at = np.arange(first[number], first[number] + own[number])
                    block, take = quotas[number].blocks_at(at, seed * 1000 + int(number) * 10)
                    parts.append(pd.DataFrame({"number": number, "block": block, "take": take}))
                if parts:
                    rows = pd.concat(parts)
                    rows["shard"], rows["place"] = shard, np.random.default_rng([seed, shard]).permutation(len(rows))
                    yield rows[["shard", "place", "number", "block", "take"]]

    return spark.range(0, shards, 1, max(1, shards // 16)).mapInPandas(
        of, "shard long, place long, number int, block long, take long")


def _cut(text: bytes, pieces: list[dict]) -> list[str]:
    """The stretches of a text between given words, with the blanks inside them."""
    spans = [m.span() for m in _WORD.finditer(text)]
    return [text[spans[p["first"]][0]:spans[p["first"] + p["words"] - 1][1]].decode() for p in pieces]


def mixed_text(docs: DataFrame, plan: Mix, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write out a mix of ``docs``: ``shard``, ``place``, ``doc_id``, ``source``, ``text``,
    dealt and sorted by shard and place."""
    wanted = plan.pieces.join(plan.documents.where("size > 0"), ["number", "start"]).groupBy("id", "tag").agg(
        F.collect_list(F.struct("shard", "place", "doc_id", "source", "first", "words")).alias("pieces"))
    texts = with_key(docs, id_col, text_col).select("id", "tag", utf8(F.col("row")[text_col]).alias("text")).dropDuplicates(["id", "tag"])

    @F.pandas_udf("array<string>")
    def cut(text: pd.Series, pieces: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, p) for t, p in zip(text, pieces)])

    parts = texts.join(wanted, ["id", "tag"]).select(
        F.explode(F.arrays_zip("pieces", cut("text", "pieces").alias("cut"))).alias("p"))
    return parts.select("p.pieces.shard", "p.pieces.place", "p.pieces.doc_id", "p.pieces.source", F.col("p.cut").alias("text")
                        ).repartition("shard").sortWithinPartitions("shard", "place", "doc_id")

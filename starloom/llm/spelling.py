"""Group spelling variants: words one edit apart, the rare ones led to the common one.

Words are dealt into blocks by how many letters of each letter group they
hold.  One edit changes these counts by one letter at most, so a word only
needs its own block and the few next to it.  There a NumPy product of the
letter-count matrices gives all squared distances; pairs at one or two are
then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import UPPER, stored

#: Letters by falling frequency in English prose, dealt in turn to the letter groups.
COMMON_LETTERS = "etaoinshrdlucmfwypvbgkqjxz"
GROUPS = 5
#: Code points of one block that a task compares at once; larger blocks are split.
PART_LETTERS = 100_000
_CELLS = 4_000_000


def word_runs(docs: DataFrame, min_length: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters of at least ``min_length``, A-Z in lower case,
    as ``doc_id`` and ``word``.  A text that is null or has none gives no rows."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([A-Za-zÀ-ÿ]{{{min_length},}})"), F.lit(1))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", UPPER, UPPER.lower()).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct values of ``word`` of at least ``min_length`` letters that occur
    at least ``min_count`` times, with their count ``n``."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _group_table() -> np.ndarray:
    table = np.arange(0x110000) % GROUPS
    for place, letter in enumerate(COMMON_LETTERS):
        turn = place % (2 * GROUPS)
        table[ord(letter)] = min(turn, 2 * GROUPS - 1 - turn)
    return table.astype(np.uint8)


def _letters(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the words in a row, and the length of each word."""
    text = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return text, words.str.len().to_numpy(dtype=np.int64)


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """How a block number changes with one letter more of each group (``unit``), and
    all steps to the blocks that a word visits: one letter more, or one letter
    replaced by one of a later group.  Of two neighbours just one visits the other."""
    unit = np.random.default_rng(7).integers(1, 1 << 62, GROUPS, dtype=np.int64)
    swaps = [unit[i] - unit[j] for i in range(GROUPS) for j in range(i)]
    return unit, np.array([*unit, *swaps], dtype=np.int64)


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word in its own block and as a visitor in the blocks next to it."""
    table, (unit, steps) = _group_table(), _steps()
    for batch in batches:
        if batch.empty:
            continue
        text, lengths = _letters(batch["word"])
        rows = np.repeat(np.arange(len(batch)), lengths)
        counts = np.bincount(rows * GROUPS + table[text], minlength=len(batch) * GROUPS).reshape(-1, GROUPS)
        own = counts @ unit
        yield pd.DataFrame({"block": own, "word": batch["word"], "n": batch["n"], "own": True})
        for step in steps:
            yield pd.DataFrame({"block": own + step, "word": batch["word"], "n": batch["n"], "own": False})


def one_edit_apart(left: np.ndarray, right: np.ndarray, left_length: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """Whether the words of each pair differ by exactly one inserted, deleted or
    replaced code point.  Rows hold code points, filled up with zeros; the
    lengths of a pair differ by one at most."""
    swapped = (left_length > right_length)[:, None]
    short, long = np.where(swapped, right, left), np.where(swapped, left, right)
    differs = short != long
    replaced = (left_length == right_length) & (differs.sum(axis=1) == 1)
    shifted = short[:, :-1] != long[:, 1:]
    tail = np.arange(shifted.shape[1]) >= differs.argmax(axis=1)[:, None]
    return replaced | ((left_length != right_length) & ~(shifted & tail).any(axis=1))


def _near_pairs(words: pd.Series, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one edit apart, of which the first is in its own block."""
    text, lengths = _letters(words)
    starts = np.cumsum(lengths) - lengths
    rows = np.repeat(np.arange(len(words)), lengths)
    padded = np.zeros((len(words), lengths.max() + 1), dtype=np.uint32)
    padded[rows, np.arange(len(text)) - starts[rows]] = text
    letters, column = np.unique(text, return_inverse=True)
    counts = np.bincount(rows * len(letters) + column, minlength=len(words) * len(letters))
    # Squared counts of words over 2000 letters need more digits than single precision has.
    counts = counts.reshape(len(words), -1).astype(np.float32 if lengths.max() <= 2000 else np.float64)
    norms = np.einsum("ij,ij->i", counts, counts)
    home = np.flatnonzero(own)
    step = max(1, _CELLS // len(words))
    found = [(home[:0], home[:0])]
    for at in range(0, len(home), step):
        a = home[at:at + step]
        gram = counts[a] @ counts.T
        gram *= -2
        gram += norms
        gram += norms[a][:, None]
        x, y = np.nonzero((gram == 1) | (gram == 2))
        x = a[x]
        keep = ~own[y] | (x < y)
        x, y = x[keep], y[keep]
        for part in range(0, len(x), max(1, _CELLS // padded.shape[1])):
            i, j = (v[part:part + max(1, _CELLS // padded.shape[1])] for v in (x, y))
            near = one_edit_apart(padded[i], padded[j], lengths[i], lengths[j])
            found.append((i[near], j[near]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare block by block; the rows of a block follow each other."""
    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        own = rows["own"].to_numpy(dtype=bool)
        if own.any() and len(rows) > 1:
            i, j = _near_pairs(rows["word"], own)
            word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
            yield pd.DataFrame({"word": word[i], "near": word[j], "near_n": n[j]})
            yield pd.DataFrame({"word": word[j], "near": word[i], "near_n": n[i]})

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        key = rows[["block", "part"]].to_numpy()
        starts = np.concatenate(([0], np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1))
        for start, end in zip(starts, starts[1:]):
            yield from pairs(rows.iloc[start:end])
        rest = rows.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield from pairs(rest)


def near_words(words: DataFrame, part_letters: int = PART_LETTERS) -> DataFrame:
    """All pairs of ``words`` (distinct ``word``, ``n``) one edit apart, in both
    directions: ``word``, ``near`` and ``near_n``.

    A block with many letters is split into parts.  Each of its words is at
    home in one part and visits the earlier ones; words of other blocks visit
    all parts.
    """
    visits = words.select("word", "n").mapInPandas(_visits, "block long, word string, n long, own boolean")
    large = (visits.where("own").groupBy("block").agg(F.sum(F.char_length("word")).alias("letters"))
             .where(F.col("letters") > part_letters)
             .select("block", F.ceil(F.col("letters") / part_letters).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    home = F.pmod(F.xxhash64("word"), parts).cast("int")
    last = F.when(F.col("own"), F.col("home")).otherwise(parts - 1)
    dealt = (visits.join(large, "block", "left").withColumn("home", home)
             .select("block", "word", "n", "own", "home", F.explode(F.sequence(F.lit(0), last)).alias("part"))
             .withColumn("own", F.col("own") & (F.col("home") == F.col("part"))).drop("home"))
    return (dealt.repartition("block", "part").sortWithinPartitions("block", "part")
            .mapInPandas(_compare, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, ratio: int = 10, part_letters: int = PART_LETTERS) -> DataFrame:
    """Lead each word to its common spelling.

    ``words`` holds distinct ``word`` values and their counts ``n``.  Returns
    per word ``form``, the near word of largest count (the first by code point
    among equals) if that is at least ``ratio`` times its own; ``root``, where
    following the forms ends; ``n``; ``n_near``, its number of near words; and
    ``form_n``.  ``form`` and ``form_n`` are null for a word without such a
    neighbour, which is its own root.  Null words are left out.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stored(words.where("word is not null").select("word", "n"))
    near = near_words(words, part_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")))
    # Counts grow by the ratio with each step, so the longest chain is short, and
    # each round below doubles the steps taken.
    longest, steps = found.agg(F.max("n")).first()[0] or 1, 0
    while longest >= ratio:
        longest, steps = longest // ratio, steps + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Remove passages that occur more than once, found by difference-cover anchors.

Hashes are taken only where a word's position modulo a period falls in a
difference cover.  For any two positions some common shift brings both into
the cover, so two equal passages always share an anchor inside them.  Only
around anchors that occur twice are whole windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored, utf8, with_key

#: Perfect difference sets: period and cover.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: An odd factor and its inverse modulo 2**64, for hashes of word runs.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_HELD = 2_000_000
_FOUND = "slot long, id long, tag int, place int"


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words, by its first word.

    A running sum of word hashes weighted by powers of an odd factor gives
    every run in one subtraction; a last factor cancels the position.
    """
    n = len(words)
    if n < length:
        return np.zeros(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), dtype=np.uint64, count=n)
    down, up = (np.full(n, f, dtype=np.uint64) for f in (_INVERSE, _FACTOR))
    down[0] = up[0] = 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * np.multiply.accumulate(down), out=sums[1:])
    return _spread((sums[length:] - sums[:-length]) * np.multiply.accumulate(up)[:n - length + 1])


def _slots(parts: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Rows to count by hash over the corpus.

    Of equal hashes met in this task only one goes to the hash's slot, so a
    passage shared by many documents brings one row per task there.  The
    others go to slots of their own.  A place known to be repeated already is
    stored as ``-1 - place``.
    """
    hashes = np.concatenate([h for *_, h, _ in parts])
    places = np.concatenate([p for *_, p in parts]).astype(np.int64)
    sizes = [len(p) for *_, p in parts]
    ids = np.repeat(np.array([i for i, *_ in parts], dtype=np.int64), sizes)
    tags = np.repeat(np.array([t for _, t, *_ in parts], dtype=np.int64), sizes)
    order = np.argsort(hashes, kind="stable")
    same = np.concatenate(([False], hashes[order][1:] == hashes[order][:-1])) if len(order) else np.zeros(0, bool)
    again, more = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order] = same
    more[order] = same | np.append(same[1:], False)
    own = _spread((ids.astype(np.uint64) ^ (tags.astype(np.uint64) << np.uint64(32))) * np.uint64(_FACTOR) + places.astype(np.uint64))
    return pd.DataFrame({"slot": np.where(again, own, hashes).view(np.int64), "id": ids, "tag": tags.astype(np.int32),
                         "place": np.where(more, -1 - places, places).astype(np.int32)})


def _repeated(texts: DataFrame, hashed: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Places of each text whose hash occurs at least twice, as ``id``, ``tag``, ``places``.

    ``hashed`` gives the hashes and places of a text from its words and the
    further columns.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for id_, tag, text, *rest in batch.itertuples(index=False, name=None):
                found, places = hashed(text.split() if text else [], *rest)
                if len(places):
                    parts.append((id_, tag, found, places))
                    held += len(places)
                if held > _HELD:
                    yield _slots(parts)
                    parts, held = [], 0
        if parts:
            yield _slots(parts)

    again = texts.mapInPandas(rows, _FOUND).repartition("slot").mapInArrow(_met_again, "id long, tag int, place int")
    return again.groupBy("id", "tag").agg(F.collect_set("place").alias("places"))


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a partition whose slot has several, or that were marked as repeated.

    A partition is held as four columns of numbers; its size follows the
    shuffle settings, as no slot gets more than one row per task.
    """
    held = pa.Table.from_batches(batches, pa.schema(
        [("slot", pa.int64()), ("id", pa.int64()), ("tag", pa.int32()), ("place", pa.int32())]))
    slots, places = held["slot"].to_numpy(), held["place"].to_numpy()
    order = np.argsort(slots)
    same = slots[order][1:] == slots[order][:-1]
    kept = places < 0
    kept[order[1:][same]] = kept[order[:-1][same]] = True
    places = np.where(places < 0, -1 - places, places)[kept]
    found = held.select(["id", "tag"]).filter(pa.array(kept)).append_column("place", pa.array(places, pa.int32()))
    yield from found.to_batches()


def repeated_windows(texts: DataFrame, window: int, period: int = 21) -> DataFrame:
    """Starts of the windows that also start elsewhere, by ``id`` and ``tag``.

    ``texts`` has ``id``, ``tag`` and ``text`` as UTF-8.  Rows that repeat all
    three are separate texts whose windows repeat each other.
    """
    cover = np.array(COVERS[period])
    reach = period - 1  # an aligned anchor starts at most this far into a window
    if window <= reach:
        raise ValueError("the window must be longer than the period less one")

    def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(words) < window:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        hashes = run_hashes(words, window - reach)
        places = (np.arange(0, len(hashes), period)[:, None] + cover).ravel()
        places = places[places < len(hashes)]
        return hashes[places], places

    def windows(words: list[bytes], near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = run_hashes(words, window)
        edge = np.zeros(len(words) + 2, dtype=np.int64)
        np.add.at(edge, np.maximum(near - reach, 0), 1)
        np.add.at(edge, near + 1, -1)
        places = np.flatnonzero(np.cumsum(edge)[:len(hashes)])
        return hashes[places], places

    candidates = stored(_repeated(texts, anchors))
    return _repeated(texts.join(candidates, ["id", "tag"]), windows)


def remove_repeated_passages(docs: DataFrame, window: int = 35, period: int = 21,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that occurs anywhere else.

    All occurrences go, the first included, and runs are judged on the input.
    Words are separated by ASCII blanks and compared as they are.  Returns
    ``row`` (the input columns), ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one blank.  Null and empty texts have no words.
    """
    keyed = with_key(docs, id_col, text_col)
    texts = keyed.select("id", "tag", utf8(F.col("row")[text_col]).alias("text"))
    starts = stored(repeated_windows(texts, window, period))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def kept(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for t, at in zip(text, places):
            words = t.split() if t else []
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if at is not None:
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
            gone = np.cumsum(gone)[:-1] > 0
            left = [w for w, g in zip(words, gone.tolist()) if not g] if at is not None else words
            out.append((len(words), int(gone.sum()), b" ".join(left).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return keyed.join(starts, ["id", "tag"], "left").select(
        "row", kept(utf8(F.col("row")[text_col]), "places").alias("k")).select("row", "k.*")

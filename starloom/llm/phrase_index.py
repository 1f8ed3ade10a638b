"""Benchmark decontamination over a positional inverted index.

The corpus is indexed in segments: each holds the positions of every word of
some documents.  A phrase is searched from its rarest word: that word's
positions, shifted back by its offset in the phrase, are intersected with the
shifted positions of the next rarest word, and so on.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import bound_batches, stored, utf8, with_key

SEGMENT_BYTES = 4 << 20
#: Words of phrases that a search task holds at a time.
BLOCK_WORDS = 2_000_000
_SEGMENT = ("segment string, docs array<struct<doc_id:long,id:long,tag:int,start:int,n_words:int>>, "
            "words binary, ends binary, places binary")
# A-Z to a-z, every other ASCII character but 0-9 and a-z to a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits in lower case; all non-ASCII characters count as letters."""
    return text.translate(_LETTERS).split() if text else []


def _segment(rows: list[tuple], gap: int) -> dict:
    """Index some documents; ``gap`` unused places between two keep phrases apart."""
    sizes = np.array([len(words) for *_, words in rows])
    starts = np.cumsum(sizes + gap) - sizes - gap
    flat = pa.array([w for *_, words in rows for w in words], pa.binary()).dictionary_encode()
    numbers, shifts = flat.indices.to_numpy(), starts - (np.cumsum(sizes) - sizes)
    places = np.arange(len(flat)) + np.repeat(shifts, sizes)
    docs = [{"doc_id": doc_id, "id": key, "tag": tag, "start": start, "n_words": n}
            for (doc_id, key, tag, _), start, n in zip(rows, starts.tolist(), sizes.tolist())]
    return {"segment": uuid.uuid4().hex, "docs": docs, "words": b" ".join(flat.dictionary.to_pylist()),
            "ends": np.cumsum(np.bincount(numbers, minlength=len(flat.dictionary))).astype(np.int32).tobytes(),
            "places": places[np.argsort(numbers, kind="stable")].astype(np.int32).tobytes()}


def build_index(docs: DataFrame, gap: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional index of a corpus: one row per segment of about 4 MB of text.

    ``words``, parted by blanks, with ``ends`` and ``places``, 32-bit numbers,
    are the posting lists.  A text is never split, so a longer one has a segment
    of its own.  Each segment is a row group of its own, so tasks write and read
    one at a time, however many they have.  Documents with
    null or empty texts are listed without postings.  ``gap`` bounds how far
    a proximity search can reach.  No shuffle is needed.
    """
    schema = pa.schema([
        ("segment", pa.string()),
        ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("id", pa.int64()), ("tag", pa.int32()),
                                     ("start", pa.int32()), ("n_words", pa.int32())]))),
        ("words", pa.binary()), ("ends", pa.binary()), ("places", pa.binary())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, key, tag, text in zip(*(batch.column(i) for i in range(4))):
                text = text.as_py()
                rows.append((doc_id.as_py(), key.as_py(), tag.as_py(), words_of(text)))
                size += len(text or b"") + 64
                if size >= SEGMENT_BYTES:
                    yield pa.RecordBatch.from_pylist([_segment(rows, gap)], schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([_segment(rows, gap)], schema)

    bound_batches(docs.sparkSession)
    row = F.col("row")
    texts = with_key(docs, id_col, text_col).select(
        row[id_col].cast("long").alias("doc_id"), "id", "tag", utf8(row[text_col]).alias("text"))
    return stored(texts.mapInArrow(index, _SEGMENT), group_rows=1)


class Phrases:
    """Runs of ``length`` consecutive words of each item; a shorter item is one run."""

    def __init__(self, items: list[tuple], length: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names, self.runs = [], []
        for name, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            for at in range(max(1, len(ids) - length + 1) if ids else 0):
                self.names.append(name)
                self.runs.append(ids[at:at + length])
        width = max(map(len, self.runs), default=0)
        self.lengths = np.array([len(r) for r in self.runs], dtype=np.int64)
        self.table = np.array([r + [-1] * (width - len(r)) for r in self.runs], dtype=np.int64).reshape(len(self.runs), width)

    def search(self, words: pa.Array, ends: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (phrase, its start places, offset of its rarest word, which stands exactly there).  With ``slack``, each word may stand
        that far from its place in the phrase."""
        if not self.runs:
            return
        at = pc.index_in(pa.array(list(self.vocabulary), pa.binary()), value_set=words)
        at = at.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        counts = np.append(np.where(at >= 0, (ends - starts)[at] if len(ends) else 0, 0), np.iinfo(np.int64).max)
        held = counts[self.table]  # padding counts as endless, so it is never the rarest
        for number in np.flatnonzero(held.min(axis=1) > 0):
            found = None
            offsets = np.argsort(held[number], kind="stable")[:self.lengths[number]]
            for offset in offsets:
                word = at[self.table[number, offset]]
                shifted = places[starts[word]:ends[word]] - offset
                found = shifted if found is None else found[_near(found, shifted, slack)]
                if not len(found):
                    break
            else:
                yield int(number), found, int(offsets[0])


def _near(found: np.ndarray, others: np.ndarray, slack: int) -> np.ndarray:
    """Which sorted places have another one within ``slack``."""
    after = np.searchsorted(others, found - slack)
    inside = after < len(others)
    inside[inside] = others[after[inside]] - found[inside] <= slack
    return inside


def _hits(row: dict, phrases: Phrases, slack: int) -> Iterator[tuple]:
    """Per document of a segment: hit words as runs of places, and the items found."""
    docs = row["docs"]
    places, ends = (np.frombuffer(row[c], dtype=np.int32) for c in ("places", "ends"))
    starts = np.array([d["start"] for d in docs])
    runs: dict[int, list] = {}
    names: dict[int, set] = {}
    for number, found, offset in phrases.search(pa.array(row["words"].split(), pa.binary()), ends, places, slack):
        for place, doc in zip(found.tolist(), (np.searchsorted(starts, found + offset, side="right") - 1).tolist()):
            first = max(0, place - slack - docs[doc]["start"])
            last = min(docs[doc]["n_words"], place + int(phrases.lengths[number]) + slack - docs[doc]["start"])
            runs.setdefault(doc, []).append((first, last))
            names.setdefault(doc, set()).add(phrases.names[number])
    for doc, d in enumerate(docs):
        hit = np.zeros(d["n_words"] if doc in runs else 0, dtype=bool)
        for first, last in runs.get(doc, ()):
            hit[first:last] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).reshape(-1, 2)
        yield (doc, d["doc_id"], d["id"], d["tag"], d["n_words"], edges.tolist(),
               [n for n in names.get(doc, ()) if n is not None])


def find_phrases(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0,
                 item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Search every phrase of ``length`` words of the items in an index.

    Returns a row for each indexed document: ``doc_id``, ``id``, ``tag``,
    ``n_words``, ``runs`` (first and end word of each hit stretch) and
    ``items`` (ids, as strings, of the items with a phrase in it).  Items
    without words match nothing; an item without an id marks words but isn't listed.
    ``slack`` above zero finds proximity matches: the words of a phrase, each
    up to that many words off its place; hit stretches then cover that reach.

    Items are searched in blocks of bounded size, each against the whole
    index, so a task never holds more than one block.
    """
    bound_batches(index.sparkSession)
    texts = items.select(F.col(item_col).cast("string").alias("item"), utf8(text_col).alias("text")).distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size * length // (BLOCK_WORDS * 5) + 1
    schema = ("segment string, doc int, doc_id long, id long, tag int, n_words long, "
              "runs array<array<int>>, items array<string>")
    names = [f.split()[0] for f in schema.split(", ")]
    found = None
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases(sorted(((r["item"], bytes(r["text"] or b"")) for r in rows), key=str), length)

        def search(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {n: batch.column(n)[i].as_py() for n in ("docs", "words", "ends", "places")}
                    hits = pd.DataFrame(list(_hits(row, phrases, slack)), columns=names[1:])
                    hits.insert(0, "segment", batch.column("segment")[i].as_py())
                    yield pa.RecordBatch.from_pandas(hits, _HITS, preserve_index=False)

        part = index.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    if blocks == 1:
        return found.drop("segment", "doc")
    merged = found.groupBy("segment", "doc").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "id", "tag", "n_words")),
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return merged.withColumn("runs", _joined("runs")).drop("segment", "doc")


_HITS = pa.schema([("segment", pa.string()), ("doc", pa.int32()), ("doc_id", pa.int64()), ("id", pa.int64()),
                   ("tag", pa.int32()), ("n_words", pa.int64()), ("runs", pa.list_(pa.list_(pa.int32()))),
                   ("items", pa.list_(pa.string()))])


def _joined(runs: str):
    """Merge sorted stretches that overlap."""
    def add(done, run):
        last = F.element_at(done, -1)
        meets = (F.size(done) > 0) & (run[0] <= F.try_element_at(done, F.lit(-1))[1])
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1),
                                      F.array(F.array(last[0], F.greatest(last[1], run[1]))))
                      ).otherwise(F.concat(done, F.array(run)))
    return F.aggregate(runs, F.array().cast("array<array<int>>"), add)


def n_hit(runs: str = "runs"):
    """Words in hit stretches."""
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])


def keep_clean(docs: DataFrame, items: DataFrame, length: int = 10,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without a phrase of any item."""
    found = find_phrases(build_index(docs, id_col=id_col, text_col=text_col), items, length)
    hit = stored(found.where(F.size("runs") > 0).select("id", "tag").distinct())
    return with_key(docs, id_col, text_col).join(hit, ["id", "tag"], "left_anti").select("row.*")

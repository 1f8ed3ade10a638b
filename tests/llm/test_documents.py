"""Document operators against plain Python on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import line_dedup, mixing, phrase_index, simhash, substring_dedup
from starloom.llm.tables import stored

SCHEMA = "doc_id long, text string, source string, row string, id int"


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up documents: copies, near copies, shared lines, odd blanks, nulls and repeated rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "B"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = text(60), "A line that many documents hold."
    rows = [(i, text(400 if i == 3 else rng.choice((0, 1, 2, 30, 80, 400)))) for i in range(60)]
    rows += [(100 + i, f"{text(20)} {passage}\t{text(9)}\n{line.upper() if i % 2 else line}  \nend {i}") for i in range(8)]
    rows += [(200, rows[3][1]), (201, rows[3][1] + " tail"), (3, rows[3][1]), (3, rows[3][1]), (None, passage), (None, None),
             (None, passage), (300, None), (301, ""), (302, " \n\x0b "), (303, "same " * 200), (304, line * 400)]
    return [(i, t, rng.choice(("a", "b", None)), "clash", 7) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5).cache()


def words_of(text):
    return (text or "").encode().split()


def test_simhash_groups_equal_all_pairs(docs, texts):
    def brute(text):
        words = words_of((text or "").encode().lower().decode())
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs).collect()
    assert Counter(r["fingerprint"] % 2**64 for r in found) == Counter(brute(t) for _, t, *_ in texts)
    for a in found:
        for b in found:
            if ((a["fingerprint"] ^ b["fingerprint"]) % 2**64).bit_count() <= 2:
                assert a["first"] == b["first"]


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a, 64))


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 3").count() == 1
    assert kept.where("doc_id = 200").count() == 0


def test_repeated_lines(docs, texts):
    key = lambda line: re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).encode().lower().decode()
    holders = defaultdict(set)
    name = lambda i, t: (i is not None, i if i is not None else t)
    for i, t, *_ in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(name(i, t))
    common = {k: max(h) for k, h in holders.items() if len(k) >= 20 and len(h) >= 3}
    expected = Counter((i, "\n".join(x for x in (t or "").split("\n") if common.get(key(x), name(i, t)) == name(i, t)))
                       for i, t, *_ in texts if i is not None)
    got = line_dedup.index_lines(docs).clean(docs).where("row.doc_id is not null").select("row.doc_id", "text").collect()
    assert Counter(map(tuple, got)) == expected
    assert common


def test_deleting_documents_brings_lines_back(docs):
    held = docs.where("doc_id between 100 and 103")
    more = docs.where("doc_id between 104 and 107")
    index = line_dedup.index_lines(held)
    before = sorted(map(str, index.clean(held).collect()))
    grown = index.insert(more)
    assert grown.clean(held).agg(F.sum("n_dropped")).first()[0] == 4
    assert sorted(map(str, grown.delete(more).clean(held).collect())) == before


def test_repeated_passages(docs, texts):
    counts = Counter(tuple(w[i:i + 35]) for _, t, *_ in texts for w in [words_of(t)] for i in range(len(w) - 34))

    def kept(text):
        words = words_of(text)
        gone = {j for i in range(len(words) - 34) if counts[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()

    got = substring_dedup.remove_repeated_passages(docs).select("row.doc_id", "kept").collect()
    assert Counter(map(tuple, got)) == Counter((i, kept(t)) for i, t, *_ in texts)


def test_difference_covers_align_any_two_positions():
    for period, cover in substring_dedup.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_phrases(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-/:-`{-\x7f]+", (t or "").encode().lower().decode())
    items = [(1, texts[62][1]), (2, "w1 w2"), (3, None), (4, "nothing of this"), (None, "w5 w6"), (2, "w1 w2")]
    runs = {(i, tuple(w[k:k + 10])) for i, t in items for w in [words(t)] for k in range(max(1, len(w) - 9) if w else 0)}

    def expected(text):
        own, hit, found = words(text), set(), set()
        for item, run in runs:
            for i in range(len(own) - len(run) + 1):
                if tuple(own[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    found.add(item)
        return len(own), len(hit), tuple(sorted(str(f) for f in found if f is not None))

    index = phrase_index.build_index(docs)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = Counter((i, *expected(t)) for i, t, *_ in texts)
    for words_held in (phrase_index.BLOCK_WORDS, 300):  # in one block and in several
        whole, phrase_index.BLOCK_WORDS = phrase_index.BLOCK_WORDS, words_held
        try:
            rows = phrase_index.find_phrases(index, bench).withColumn("n", phrase_index.n_hit()).collect()
        finally:
            phrase_index.BLOCK_WORDS = whole
        assert Counter((r["doc_id"], r["n_words"], r["n"], tuple(sorted(r["items"]))) for r in rows) == want


def test_items_without_words_in_a_block(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x")], "doc_id long, text string")
    index = phrase_index.build_index(docs)
    items = spark.createDataFrame([(7, "b c")], "item_id long, text string")
    assert {tuple(r["items"]) for r in phrase_index.find_phrases(index, items.limit(0)).collect()} == {()}
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 2)  # several blocks, one item
    assert {r["doc_id"]: r["items"] for r in phrase_index.find_phrases(index, items).collect()} == {1: ["7"], 2: []}


def test_index_is_stored_segment_by_segment(spark):
    text = "lorem ipsum dolor " * (phrase_index.SEGMENT_BYTES // 18 + 1)
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string").coalesce(1)
    index = phrase_index.build_index(docs)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 3 and max(groups) == 1


def test_stored_tables_have_small_row_groups(spark):
    noise = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"-{i}")), 256) for i in range(32)])
    table = stored(spark.range(0, 20_000, 1, 1).select(noise.alias("text")))
    assert table.count() == 20_000
    assert pq.ParquetFile(table.inputFiles()[0].removeprefix("file://")).metadata.num_row_groups > 1


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red big old house"), (2, "red x x x x x house")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red house")], "item_id long, text string")
    found = phrase_index.find_phrases(phrase_index.build_index(docs), items, slack=2)
    assert [r["doc_id"] for r in found.where("size(items) > 0").collect()] == [1]


def test_proximity_at_the_start_of_a_document(spark):
    docs = spark.createDataFrame([(1, "red red"), (2, "house red red")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(7, "red house")], "item_id long, text string")
    found = phrase_index.find_phrases(phrase_index.build_index(docs), items, slack=2)
    assert {r["doc_id"]: r["items"] for r in found.collect()} == {1: [], 2: ["7"]}


def test_mix_meets_targets(docs, texts):
    plan = mixing.mix(docs)
    rows = plan.taken().collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((i, len(words_of(t))) for i, t, *_ in texts)
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    text = mixing.mixed_text(docs, plan).collect()
    assert sum(len(words_of(r["text"])) for r in text) == sum(r["taken"] for r in rows)
    again = mixing.mix(docs.repartition(3)).taken().collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_share_out_reshares_the_excess():
    assert mixing.share_out([10, 100, 0], [3, 1, 1], 3) == [30.0, 80.0, 0.0]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.index_lines(none).clean(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert phrase_index.build_index(none).count() == 0
    assert mixing.mix(none).taken().count() == 0

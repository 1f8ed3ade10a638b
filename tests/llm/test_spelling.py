"""Spelling variants against a plain comparison of all words (texts made up for the test)."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return out


def made_up_words() -> dict[str, int]:
    rng = np.random.default_rng(3)
    words = {}
    for stem in ("language", "straßen", "réponse", "aaaaaaaa", "abababab"):
        words[stem] = 1000
        for _ in range(40):
            letters = list(stem)
            for _ in range(rng.integers(1, 3)):
                at = rng.integers(len(letters))
                letters[at:at + rng.integers(2)] = rng.choice(list("abeéß"), rng.integers(3))
            words.setdefault("".join(letters), int(rng.choice([1, 2, 9, 10, 100])))
    words["x" * 5000], words["x" * 5001] = 1, 10
    return words


@pytest.mark.parametrize("part_letters", [60, 100_000])
def test_variants_agree_with_all_pairs(spark, part_letters):
    """Also with blocks split into many parts."""
    words = made_up_words()
    table = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    found = spelling.spelling_variants(table, part_letters=part_letters)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(words)
    assert {r[0]: tuple(r)[1:] for r in rows} == expected(words)


def test_ties_go_to_the_first_by_code_point(spark):
    table = spark.createDataFrame([("wordinga", 1), ("wordingé", 50), ("wordingz", 50)], "word string, n long")
    assert {r.word: r.form for r in spelling.spelling_variants(table).collect()} == {
        "wordinga": "wordingz", "wordingé": None, "wordingz": None}


def test_words_of_texts(spark):
    """Only A-Z is lowered; digits and signs end a word; null and empty texts have none."""
    docs = spark.createDataFrame(
        [(1, "Language LANGUAGE2languages short", 0), (2, None, 0), (3, "", 0), (4, "ÉCOLESÜD école", 0), (5, "language", 0)],
        "doc_id long, text string, word int")
    words = spelling.word_runs(docs)
    assert sorted((r.doc_id, r.word) for r in words.collect()) == [
        (1, "language"), (1, "language"), (1, "languages"), (4, "ÉcolesÜd"), (5, "language")]
    assert [tuple(r) for r in spelling.vocabulary(words).collect()] == [("language", 3)]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_ratio_that_could_lead_in_a_circle(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([("word", 1)], "word string, n long"), ratio=1)

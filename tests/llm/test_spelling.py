import random
from collections import Counter

import pytest

from savant.llm import spelling
from tests.llm.rows import documents, odd_documents


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str], min_length: int, min_count: int) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= min_count}
    partners = {w: [x for x in n if near(w, x)] for w in n}
    form = {}
    for w, others in partners.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best is not None and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {w: (form.get(w), root(w), n[w], len(partners[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("block_words", [2_000, 2])
def test_equals_comparing_all_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(5)  # made-up words over a small alphabet, so that many are near
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(3_000)]
    found = spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string"), min_length=2, min_count=2)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == expected(words, 2, 2)


def test_words_of_documents(spark):
    rows = spelling.document_words(documents(spark, ["Ab,ÀB c3d", None, ""])).collect()
    assert [r.word for r in rows] == ["ab", "Àb", "c", "d"]


def test_odd_and_empty_tables(spark):
    rows = spelling.group_spellings(spelling.document_words(odd_documents(spark))).collect()
    assert [(r.word, r.n, r.form, r.root) for r in rows] == [("words", 30_001, None, "words")]
    assert spelling.group_spellings(spelling.document_words(documents(spark, []))).count() == 0

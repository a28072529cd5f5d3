import os

from savant.llm.token_counts import count_tokens
from tests.llm.rows import documents, odd_documents
from tokenizers import Tokenizer

#: Made-up texts where letters, marks, digits and special tokens touch.
TEXTS = [
    None, "", " \t\n", "Hello, world!", "don't we're 'tis rock'n'roll", "e-mail (me@site.example) 12,345.67", "word<|endoftext|>word <|startoftext|>",
    "café İstanbul. ſo K.", "naïve,naïve;naïve", "日本語のテキスト、です。", "a\u0085b c d", "≠ x.́y", "x" * 5000, "«Où?» — «Là.»", "a|b|c ||| ...)",
]


def path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_counts_equal_those_of_whole_texts(spark):
    whole = Tokenizer.from_file(path())
    rows = count_tokens(documents(spark, TEXTS), path(), limit=3).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        expected = len(whole.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len((r.text or "").encode()), expected > 3), r.text


def test_odd_rows_and_columns(spark):
    rows = count_tokens(odd_documents(spark).selectExpr("*", "'kept' AS seen", "'old' AS n_tokens"), path()).collect()
    assert len(rows) == 6 and {r.seen for r in rows} == {"kept"}
    assert sorted(r.n_tokens for r in rows) == [0, 0, 5, 5, 5, 60_000]
    assert count_tokens(documents(spark, []), path()).count() == 0

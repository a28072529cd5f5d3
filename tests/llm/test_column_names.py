"""Extra columns of any name come through, on made-up rows."""

import pytest

from savant.llm import decontamination, mixing, simhash, toxicity

from .rows import documents

NAMES = ["_key", "_row", "_bucket", "_number", "_source", "_name", "_doc", "_id", "_hash", "_copy", "copy", "again", "bad_id", "bad_hash"]


@pytest.fixture(scope="module")
def rows(spark):
    texts = [f"text number {i} about the {w} in the long morning light of the north" for i, w in enumerate(["mill", "river", "town", "hill"] * 5)]
    extra = [f"concat('{name} ', doc_id) AS `{name}`" for name in NAMES]
    return documents(spark, [*texts, texts[0]]).selectExpr("*", *extra, "named_struct('two words', doc_id) AS `a struct`")


@pytest.mark.parametrize("apply", [
    mixing.mix_sources,
    simhash.one_per_group,
    lambda docs: toxicity.score_toxicity(docs, toxicity.default_lexicon()),
    lambda docs: decontamination.remove_contaminated(docs, docs.selectExpr("doc_id AS item_id", "'some other words' AS text")),
])
def test_columns_keep_their_values(rows, apply):
    found = apply(rows).collect()
    assert len(found) >= 20
    for r in found:
        assert [r[name] for name in NAMES] == [f"{name} {r.doc_id}" for name in NAMES] and r["a struct"]["two words"] == r.doc_id

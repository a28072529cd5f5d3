"""The whole pipeline on a few made-up documents."""

import random
import tempfile

import corpus_pipeline
from tests.llm.rows import documents


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 7)))
    clean = [" ".join(word() for _ in range(60)) for _ in range(8)]
    passage = " ".join(word() for _ in range(20))
    texts = [*clean, clean[0], f"{clean[1][:100]} {passage}", "you stupid idiot, you worthless moron", f"{clean[2][::-1]} password: hunter2222", None]
    folder = tempfile.mkdtemp(prefix="savant-corpus-")
    docs = documents(spark, texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(kept) == {*range(8), 11, 12}
    assert [kept[i] for i in range(8)] == clean and kept[11].endswith("[secret]") and kept[12] is None

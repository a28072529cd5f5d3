"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet``,
and returns a row for each row of the table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from savant.llm import decontamination, licenses, mixing, neighbours, page_text, personal_data, quality, secrets, simhash, toxicity
from savant.llm import token_counts as token_lengths


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses each document states or contains, with spans and the share of the text that matched."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    told = F.transform("licenses", lambda x: F.concat_ws(":", x["name"], x["start"].cast("string"), x["end"].cast("string"), F.round(x["coverage"], 3).cast("string")))
    names = F.array_sort(F.array_distinct(F.col("licenses.name")))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_spans"), F.concat_ws(",", names).alias("licenses"), F.concat_ws(",", told).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether that spoils it for training."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda x: x.cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document, with counts and a digest of the pattern matches."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "network")
    kinds = {"assign": 0, "access": 1, "hex": 2, "network": 3}
    rank = F.create_map(*(F.lit(x) for pair in kinds.items() for x in pair))
    ordered = F.array_sort(F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.withColumn("secrets", ordered).select(
        "doc_id",
        *(_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learnt from the labelled ones."""
    return toxicity.toxic_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a mixture that keeps every source at its target share."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "source", "mix_slot", "mix_place")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, by what it compresses like."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_main_text(_table(spark, data_dir, "pages"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document, with counts and a digest of the pattern matches."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = ["email", "ip", "card", "phone"]
    base = F.filter("findings", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(_count(F.col("findings"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context of 2,048."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return token_lengths.count_tokens(_table(spark, data_dir, "documents"), path).select("doc_id", "n_bytes", "n_tokens", "over_limit")

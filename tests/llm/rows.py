"""Rows that every operator must cope with; all texts are made up."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], schema: str = SCHEMA) -> DataFrame:
    """Documents 0, 1, … with the given texts."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], schema)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and empty texts, a null id, a repeated row, a null source and a long text."""
    rows = [
        (1, None, "en", "a", 0), (2, "", "en", None, 0), (None, "lost words without an id", "en", "a", 5),
        (4, "the same row twice here", "en", "a", 5), (4, "the same row twice here", "en", "a", 5), (5, "long words " * 30_000, "en", "b", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)

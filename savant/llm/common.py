"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.session import checkpoint_root

#: Most labelled documents a classifier is fitted on, and the longest text among them.
TRAINING_DOCUMENTS = 5_000
TRAINING_CHARS = 20_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_spans(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """``text`` with each stretch covered by ``spans`` replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(documents: DataFrame, find: Callable[[list[str]], list[list[tuple[int, int, str]]]], mark: str) -> DataFrame:
    """``documents`` with the spans that ``find`` reports in ``text`` replaced by ``mark``.

    Overlapping spans are replaced together.  All rows stay, null texts stay null, and the
    other columns pass as they are, whatever their types.
    """
    place = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, field = batch.column(place).to_pylist(), batch.schema.field(place)
            spans = find([text or "" for text in old])
            new = [replace_spans(text, own, mark) if own else text for text, own in zip(old, spans, strict=True)]
            yield batch.set_column(place, field, pa.array(new, field.type))

    return documents.mapInArrow(clean, documents.schema)


def held_out() -> F.Column:
    """True for the fifth of the documents whose labels no model may see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_DOCUMENTS, chars: int = TRAINING_CHARS
) -> pd.DataFrame:
    """At most ``rows`` labelled texts outside the held-out fold, as ``doc_id, text, y``.

    The rows are those whose ids hash lowest, so the sample does not depend on how the
    tables are stored.  Repeated labels of one document count once, by their maximum.
    Texts above ``chars`` characters are left out of the fit (never of the scoring).
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("y"))
        .where(F.col("doc_id").isNotNull() & F.col("y").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("y").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.where(F.length("text") <= chars).join(F.broadcast(chosen), "doc_id").toPandas()
    return sample.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], l2)
    for _ in range(steps):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (p - y) + penalty * w)
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))  # separable classes would overshoot
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

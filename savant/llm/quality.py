"""Text quality by compression against good and bad examples.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts
labelled bad.  A text is cut into short pieces and compressed with each; whichever
dictionary saves more tells what the text resembles.  The difference in size per byte,
with the compressed size itself, becomes a probability through a logistic curve fitted on
labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from savant.llm.common import fit_logistic, held_out, labelled_sample, sigmoid

#: Bytes that are compressed at a time; longer pieces would resemble themselves more than a dictionary.
PIECE = 1000
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass
class QualityModel:
    """Both dictionaries as bytes, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability from 0 to 1 that each text is good."""
        if not texts:
            return np.zeros(0)
        x = features(texts, compressor(self.good), compressor(self.bad))
        return sigmoid(np.column_stack([x, np.ones(len(x))]) @ self.weights)


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the end of the texts themselves where they are too few to train one."""
    samples = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def features(texts: list[str], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: bytes saved by the good dictionary over the bad one, its square, and the compressed size, each per byte."""
    rows = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        pieces = _pieces(text)
        if pieces:
            length = sum(map(len, pieces))
            with_good = sum(len(good.compress(piece)) for piece in pieces)
            with_bad = sum(len(bad.compress(piece)) for piece in pieces)
            difference = 10 * (with_bad - with_good) / length
            rows[i] = difference, difference**2, 5 * with_good / length
    return rows


def learn_quality(sample: pd.DataFrame) -> QualityModel:
    """Dictionaries from every other labelled text (``text, y``), the curve from the rest.

    With labels of one kind, or none, the score is the same for every text.
    """
    share = (sample["y"].sum() + 1) / (len(sample) + 2)
    constant = QualityModel(b"", b"", np.array([0, 0, 0, np.log(share / (1 - share))]))
    first, second = sample.iloc[::2], sample.iloc[1::2]
    if first["y"].nunique() < 2 or second["y"].nunique() < 2:
        return constant
    good, bad = (_dictionary(first.loc[first["y"] == y, "text"].tolist()) for y in (1, 0))
    x = features(second["text"].tolist(), compressor(good), compressor(bad))
    return QualityModel(good, bad, fit_logistic(x, second["y"].to_numpy(float)))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.3.

    One row per input row; a null text scores as an empty one.
    """
    model = learn_quality(labelled_sample(documents, labels, "quality"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text or "" for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "held_out": frame["held_out"], "score": model.score(texts)})

    texts = documents.select("doc_id", held_out().alias("held_out"), "text")
    scored = texts.mapInPandas(score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")
    return scored.selectExpr("*", "cast(score >= 0.3 as int) as predicted")

"""How many tokens each text has, without moving or counting its words across tasks.

Tokenizers that drop white space and never join two words give a text as many tokens as
its words have together, so a word's count can be looked up.  There are two tables:

* the words of the tokenizer's own vocabulary, which are the frequent ones, are encoded
  once and sent to every task.  The table has at most two rows a vocabulary entry;
* every other word is encoded where it occurs and remembered by the Python worker, which
  later tasks reuse.

Both only save time: a word's count is always what the tokenizer itself gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A run of Latin letters that ends at white space or punctuation, or else all up to white
#: space.  Letters and punctuation never share a token; '|' stays, as special tokens hold it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PIECE = re.compile(rf"[{_LETTERS}]++(?=[-.,;:!?()\"'/<]|[ \t-\r]|\Z)|[^ \t-\r]+")

#: Most words a worker remembers, and the longest of them.
CACHED_WORDS = 1_000_000
CACHED_CHARS = 40

_workers: dict[int, tuple[Tokenizer, dict[str, int]]] = {}


def _worker(key: int, definition: str) -> tuple[Tokenizer, dict[str, int]]:
    """This Python worker's tokenizer and the words it remembers, kept from task to task."""
    if key not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _workers[key] = _tokenizer(definition), {}
    return _workers[key]


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch(words, add_special_tokens=False)]


def _frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the vocabulary's words, also with a capital first letter."""
    entries = (re.sub("</w>$", "", entry) for entry in tokenizer.get_vocab())
    plain = {word for word in entries if re.fullmatch("[a-z]+", word)}
    words = sorted(plain | {word.capitalize() for word in plain})
    return dict(zip(words, _lengths(tokenizer, words)))


def _load(path: str) -> tuple[str, Tokenizer]:
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = _tokenizer(definition)
    whole, *parts = _lengths(tokenizer, ["Two words, joined", "Two", "words", ",", "joined"])
    if whole != sum(parts):
        raise ValueError(f"{path} gives white space tokens of its own, so words can't be counted apart")
    return definition, tokenizer


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_path`` is a ``tokenizers`` file on the machine that plans the job.  No begin,
    end or padding tokens are counted; special tokens written out in a text count as one each.
    Null and empty texts have no tokens.  All columns and rows stay, repeated ones too; columns
    of the three names are replaced.
    """
    definition, tokenizer = _load(tokenizer_path)
    key = hash(definition)
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((definition, _frequent_lengths(tokenizer)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, frequent = shared.value
        encoder, seen = _worker(key, definition)

        def count(text: str) -> int:
            total, missing = 0, []
            for match in PIECE.finditer(text):
                word = match[0]
                n = frequent.get(word) or seen.get(word)
                if n is None:
                    missing.append(word)
                else:
                    total += n
            for start in range(0, len(missing), 10_000):
                part = missing[start : start + 10_000]
                words = list(dict.fromkeys(part))
                lengths = dict(zip(words, _lengths(encoder, words)))
                total += sum(map(lengths.__getitem__, part))
                if len(seen) + len(words) > CACHED_WORDS:
                    seen.clear()
                seen.update((w, n) for w, n in lengths.items() if len(w) <= CACHED_CHARS)
            return total

        for texts in batches:
            yield texts.map(count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    counted = documents.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

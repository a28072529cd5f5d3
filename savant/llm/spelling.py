"""Groups spellings of one word: each word points to a far more frequent one, one edit away.

The vocabulary is cut into blocks of words that share their first or their last half, since
two words one edit apart agree in one of them.  Each block becomes a minimal acceptor.  It
is composed with a transducer that makes exactly one edit, and with itself again: walking
from the shared initial state, every accepted pair of words is one edit apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.llm.common import checkpointed

WORD = "[A-Za-zÀ-ÿ]+"
#: Words of a block, from which it is cut into blocks that differ in two places at most.
BLOCK_WORDS = 2_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters, with A-Z made lower case.

    Null and empty texts have no words; repeated rows count again.
    """
    runs = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def minimal_acceptor(words: list[str]) -> tuple[list[tuple[bool, dict[str, int]]], int]:
    """States (final, transitions) of the smallest automaton for ``words``, and its initial state."""
    states: list[tuple[bool, dict[str, int]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, {}]]  # the states along the last word that may still change
    last = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1][last[len(path) - 1]] = store(final, edges)

    def store(final: bool, edges: dict[str, int]) -> int:
        signature = (final, tuple(edges.items()))
        if signature not in known:
            known[signature] = len(states)
            states.append((final, edges))
        return known[signature]

    for word in sorted(set(words)):
        close(len(commonprefix([last, word])))
        path.extend([False, {}] for _ in range(len(path) - 1, len(word)))
        path[-1][0] = True
        last = word
    close(0)
    return states, store(*path[0])


def _both_accept(states, a: int, b: int, length: int, but: str = "") -> Iterator[str]:
    """Strings of ``length`` accepted from both states, whose first character isn't ``but``."""
    stack = [(a, b, "")]
    while stack:
        a, b, text = stack.pop()
        if len(text) == length:
            if states[a][0] and states[b][0]:
                yield text
            continue
        others = states[b][1]
        for char, target in states[a][1].items():
            if char in others and (text or char != but):
                stack.append((target, others[char], text + char))


def one_edit_pairs(words: list[str], length: int, at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs of ``words`` one edit apart, the shorter of which has ``length`` characters.

    ``at_end`` tells whether a character added behind the shorter word counts.
    """
    states, start = minimal_acceptor(words)
    stack = [(start, "")]
    while stack:
        state, head = stack.pop()
        rest = length - len(head)
        edges = list(states[state][1].items())
        for i, (char, target) in enumerate(edges):
            if rest > 0:
                for other, other_target in edges[i + 1 :]:
                    for tail in _both_accept(states, target, other_target, rest - 1):
                        yield head + char + tail, head + other + tail
                stack.append((target, head + char))
            if rest > 0 or at_end:
                for tail in _both_accept(states, target, state, rest, but=char):
                    yield head + tail, head + char + tail


def _blocks(words: DataFrame, ranges) -> DataFrame:
    """Every word once per block: ``size`` is the length of the shorter word of its pairs, and
    the edit lies in ``low`` to ``high`` (exclusive), between the shared ``head`` and ``tail``."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    placed = words.select("word", "n", sizes).select("*", F.explode(ranges(F.col("size"))).alias("at")).select("*", "at.*")
    return placed.select(
        "word", "n", "size", "low", "high", F.expr("left(word, low)").alias("head"), F.expr("right(word, size - high)").alias("tail")
    )


def _range(low, high):
    return F.struct(F.lit(low).cast("int").alias("low"), high.cast("int").alias("high"))


def _halves(size):
    half = F.floor(size / 2)
    return F.array(_range(0, half), F.struct(half.cast("int").alias("low"), (size + 1).alias("high")))


def _steps(size):
    starts = F.sequence(F.lit(0), size, F.lit(2))
    return F.transform(starts, lambda i: F.struct(i.alias("low"), F.least(i + 2, size + 1).alias("high")))


_BLOCK = ["size", "low", "high", "head", "tail"]


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for block in batch.itertuples():
            counts = {w["word"]: w["n"] for w in block.words}
            closed = max(block.size - block.high, 0)  # characters of the shared tail
            middles = [word[block.low : len(word) - closed] for word in counts]
            shared = len(commonprefix(middles))
            head, tail = min(counts)[: block.low + shared], block.tail
            pairs = one_edit_pairs([m[shared:] for m in middles], block.size - closed - len(head), at_end=block.high > block.size)
            for a, b in pairs:
                a, b = head + a + tail, head + b + tail
                found += [(a, b, counts[b]), (b, a, counts[a])]
        yield pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of ``words`` (``word, n``, each once) one edit apart, both ways.

    Blocks of more than :data:`BLOCK_WORDS` words are cut again by where the edit lies.  What
    is left differs in three characters at most, so no block grows with the vocabulary.
    """
    halves = _blocks(words, _halves)
    sizes = halves.groupBy(*_BLOCK).agg(F.count("*").alias("_words")).where("_words > 1")
    crowded = sizes.where(F.col("_words") > BLOCK_WORDS)
    small = halves.join(sizes.where(F.col("_words") <= BLOCK_WORDS), _BLOCK).select(*halves.columns)
    again = halves.join(crowded, _BLOCK).select("word", "n", "size", F.col("low").alias("_low"), F.col("high").alias("_high"))
    steps = again.select("*", F.explode(_steps(F.col("size"))).alias("at")).select("*", "at.*")
    steps = steps.select(
        "word", "n", "size", F.greatest("low", "_low").alias("low"), F.least("high", "_high").alias("high")
    ).where("low < high")
    steps = steps.select("*", F.expr("left(word, low)").alias("head"), F.expr("right(word, size - high)").alias("tail"))
    blocks = small.unionByName(steps).groupBy(*_BLOCK).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    return blocks.where(F.size("words") > 1).mapInPandas(_near_words, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word of each chain of ``forms`` (``word, form``).

    Every round doubles the distance a word has looked ahead.
    """
    reach = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reach.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        further = reach.join(ahead, F.col("root") == F.col("_at"), "left")
        reach = checkpointed(further.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if reach.where("_moved").isEmpty():
            return reach.select("word", "root")
        reach = reach.drop("_moved")


def group_spellings(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The common spelling of every word in ``words`` (one row per occurrence, column ``word``).

    Words of at least ``min_length`` characters and ``min_count`` occurrences (``n``) take part.
    ``form`` is a word's most frequent near word (ties: the smallest), if it occurs at least
    ``ratio`` times as often, with its count ``form_n``; ``n_near`` counts all near words.
    ``root`` is the word reached by following forms to the last.  Null words are left out; other
    columns are ignored; without words there are no rows.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = checkpointed(counted.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("_order"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    told = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("_best.near").alias("_form"), (-F.col("_best._order")).alias("_form_n")
    )
    common = F.col("_form_n") >= ratio * F.col("n")
    told = checkpointed(told.select("word", "n", "n_near", F.when(common, F.col("_form")).alias("form"), F.when(common, F.col("_form_n")).alias("form_n")))
    rooted = told.join(_roots(told.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Toxicity scores from a weighted lexicon.

A text is folded first: case, accents, look-alike letters of other alphabets and digits
that stand for letters all become plain letters, so ``1D1OT`` reads ``idiot``.  One
Aho-Corasick pass then finds every lexicon term: a word of its own, or a stem with an
ending, written ``stem*``.  Terms inside an exception phrase do not count.  The summed
weights per word of text become a probability through a logistic curve.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from savant.llm.common import fit_logistic, held_out, labelled_sample, sigmoid

#: Insults that count before any label is seen.
INSULTS = [
    "asshole", "bastard", "bitch", "clown", "cretin", "crybaby", "disgusting", "dumbass", "filth", "garbage",
    "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scum", "scumbag", "slut", "stupid", "trash",
    "vermin", "whore", "worthless",
]

#: Letters of other alphabets that look like Latin ones, and the Latin ones.
LOOKALIKES = (
    "аеорсухіјѕԁһкмтвнαορεικντυχ",
    "aeopcyxijsdhkmtbhaopeikvtux",
)
#: Digits and signs that stand for letters. The letter l is written as i, as both look like 1.
SUBSTITUTES = ("0134578@$!|l", "oieastbasiii")


def _folding() -> dict[int, str]:
    table = {}
    for code in [*range(0x41, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        letter = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if letter.isascii() and letter.isalpha() and letter != chr(code):
            table[code] = letter
    for look, letter in zip(*LOOKALIKES, strict=True):
        table[ord(look)] = letter
        if len(look.upper()) == 1:
            table[ord(look.upper())] = letter
    for sign, letter in zip(*SUBSTITUTES, strict=True):
        table[ord(sign)] = letter
    return {code: "i" if letter == "l" else letter for code, letter in table.items()}


FOLDING = _folding()


def fold(text: str) -> str:
    """``text`` in plain letters; every character keeps its position."""
    return text.translate(FOLDING)


@dataclass
class Lexicon:
    """Term weights and exception phrases, all folded, and the calibration curve."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 2.0
    intercept: float = 12.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the letters of every term; a word and a stem with the same letters are kept together."""
        found = ahocorasick.Automaton()
        for term in self.weights:
            letters = term.rstrip("*")
            found.add_word(letters, (*found.get(letters, ()), term))
        if self.weights:
            found.make_automaton()
        return found


def default_lexicon() -> Lexicon:
    return Lexicon({fold(term): 1.0 for term in INSULTS})


def _phrases(folded: str, start: int, end: int) -> tuple[str, str]:
    """The term at ``start:end`` with the word before it and with the word after it."""
    before = re.search(r"(\w+)\W{1,3}$", folded[max(0, start - 40) : start])
    after = re.match(r"\W{1,3}(\w+)", folded[end : end + 40])
    term = folded[start:end]
    return (f"{before[1]} {term}" if before else "", f"{term} {after[1]}" if after else "")


def hits(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[str, tuple[str, str]]]:
    """Each lexicon term found in ``text``, and its two phrases."""
    if not len(automaton):
        return
    folded = fold(text)
    for last, terms in automaton.iter(folded):
        start, end = last + 1 - len(terms[0].rstrip("*")), last + 1
        if start and text[start - 1].isalpha():
            continue
        goes_on = end < len(text) and text[end].isalpha()
        for term in terms:
            if (term[-1] == "*") == goes_on:
                yield term, _phrases(folded, start, end)


def density(text: str, lexicon: Lexicon, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the terms found, per word of text; the first hits count in part, as one may be chance."""
    total = sum(
        lexicon.weights[term] for term, phrases in hits(text, automaton) if lexicon.exceptions.isdisjoint(phrases)
    )
    return total * total / (total + 1) / (text.count(" ") + text.count("\n") + 1)


def _evidence(value: float) -> float:
    return math.log(value + 1e-5)


def _terms(text: str) -> set[str]:
    """The words of a text and their stems of 4 to 8 letters."""
    words = set(re.findall(r"[^\W\d_]{4,}", fold(text)))
    return words | {f"{word[:n]}*" for word in words for n in range(4, min(9, len(word)))}


def learn_lexicon(sample: pd.DataFrame, min_documents: int = 5, lift: float = 5.0, surprise: float = 4.0) -> Lexicon:
    """Terms, weights, exception phrases and calibration from labelled texts (``text, y``).

    The built-in insults come first.  A further word or stem joins when, among the toxic
    texts that hold no term chosen so far, at least ``min_documents`` have it, ``lift``
    times its rate in clean texts, and ``surprise`` standard deviations more than that
    rate explains.  Looking at texts without a term only keeps out ordinary words of toxic
    texts.  The term in most of them wins, less what chance explains, then the longest.
    A stem may also start harmless words: a single one in a text then proves little.
    """
    lexicon = default_lexicon()
    if sample["y"].nunique() < 2:
        return lexicon
    toxic = [_terms(text) for text in sample.loc[sample["y"] == 1, "text"]]
    seen = Counter(term for terms in toxic for term in terms)
    known = set(lexicon.weights)
    maybe = known | {term for term, n in seen.items() if n >= min_documents}
    clean = Counter(term for text in sample.loc[sample["y"] == 0, "text"] for term in _terms(text) & maybe)
    rate = {term: (clean[term] + 0.5) / (len(sample) - len(toxic) + 1) for term in maybe}
    left = [terms & maybe for terms in toxic if known.isdisjoint(terms)]
    while left:
        found = Counter(term for terms in left for term in terms)
        chance = {term: rate[term] * len(left) for term in found}
        marks = [
            term
            for term, n in found.items()
            if n >= max(min_documents, lift * chance[term]) and n - chance[term] >= surprise * math.sqrt(chance[term] + 1)
        ]
        if not marks:
            break
        term = min(marks, key=lambda term: (chance[term] - found[term], -len(term), term))
        known.add(term)
        left = [terms for terms in left if term not in terms]
    odds = {t: math.log((seen[t] + 1) / (len(toxic) + 2)) - math.log((clean[t] + 1) / (len(sample) - len(toxic) + 2)) for t in known}
    strongest = max(odds.values())
    lexicon.weights = {t: 1.0 if not seen[t] + clean[t] else max(0.0, odds[t] / strongest) for t in sorted(known)}
    automaton = lexicon.automaton()
    phrases = {0: Counter(), 1: Counter()}
    for text, y in zip(sample["text"], sample["y"], strict=True):
        phrases[int(y)].update({p for _, both in hits(text, automaton) for p in both if p})
    lexicon.exceptions = {p for p, n in phrases[0].items() if n >= min_documents and not phrases[1][p]}
    x = np.array([_evidence(density(text, lexicon, automaton)) for text in sample["text"]])
    lexicon.slope, lexicon.intercept = fit_logistic(x[:, None], sample["y"].to_numpy(float))
    return lexicon


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``documents`` with ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Every row and column stays.  A null text scores as an empty one; equal texts get equal
    scores; a column already called ``toxicity`` is replaced.
    """
    kept = documents.drop("toxicity")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for frame in frames:
            x = np.array([_evidence(density(text or "", lexicon, automaton)) for text in frame["text"]], float)
            yield frame.assign(toxicity=sigmoid(lexicon.slope * x + lexicon.intercept))

    return kept.mapInPandas(score, StructType([*kept.schema, StructField("toxicity", DoubleType())]))


def toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted``, with the lexicon learnt from ``labels``.

    One row per input row; ``predicted`` is 1 from a score of 0.5.  Without usable labels
    the built-in insults decide alone.
    """
    lexicon = learn_lexicon(labelled_sample(documents, labels, "toxic"))
    scored = score_toxicity(documents.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), scored.toxicity.alias("score"), (scored.toxicity >= 0.5).cast("int").alias("predicted"))

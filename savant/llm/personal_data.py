"""Personal data in text: fixed patterns, and boosted trees for further formats.

E-mail addresses, IPv4 addresses, payment card numbers and international phone numbers
are always reported.  High-recall generators then propose spans in looser formats: written
out e-mail addresses, national phone numbers, bank accounts and identity numbers.  Boosted
trees judge each proposal by its format and the words around it; a threshold per format
decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.llm.common import redact
from savant.llm.trees import BoostedTrees

LOCAL_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NOT_DIGITS = bytes(i for i in range(256) if not 48 <= i < 58)

#: Looser formats, by name.
PROPOSALS = {
    "written_email": re.compile(r"\b[A-Za-z0-9._-]{2,30}\s?[(\[]?\s?\b(?:at|AT)\b\s?[)\]]?\s?[A-Za-z0-9-]{2,30}\s?[(\[]?\s?\b(?:dot|DOT)\b\s?[)\]]?\s?[A-Za-z]{2,6}\b"),
    "local_phone": re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![\w-])"),
    "bank_account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
    "identity_number": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
FORMATS = list(PROPOSALS)
#: Words near a span that speak for personal data, and words that speak against it.
HINTS = ["phone", "tel", "call", "mobile", "fax", "mail", "contact", "write", "iban", "account", "bank", "ssn", "social", "security"]
OTHERS = ["version", "order", "invoice", "isbn", "article", "page", "part", "serial", "model", "ticket", "range", "score", "build"]
KINDS = ["email", "ip", "card", "phone", *FORMATS]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, str]]:
    """Addresses from left to right, found by their @ so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every match of the four patterns."""
    spans = list(_emails(text)) if "@" in text else []
    digits = len(text.encode("ascii", "replace").translate(None, NOT_DIGITS))
    if digits >= 4 and "." in text:
        spans += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    if digits >= 16:
        for m in CARD.finditer(text):
            number = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(number) <= 19 and luhn(number):
                spans.append((m.start(), m.end(), "card"))
    if digits >= 8 and "+" in text:
        spans += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def proposals(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans in the looser formats; they may overlap."""
    lowered = " dot " in text or " DOT " in text or "dot)" in text or "[dot" in text or "(dot" in text
    digits = len(text.encode("ascii", "replace").translate(None, NOT_DIGITS))
    for name, pattern in PROPOSALS.items():
        if lowered if name == "written_email" else digits >= 7:
            yield from ((m.start(), m.end(), name) for m in pattern.finditer(text))


def _account_check(span: str) -> bool:
    """The mod-97 check of an international bank account number."""
    plain = re.sub(r"\s", "", span)
    return len(plain) >= 15 and plain.isalnum() and plain.isascii() and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def describe(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format and context of a proposed span as numbers."""
    span = text[start:end]
    before = re.findall(r"[a-z]+", text[max(0, start - 40) : start].lower())[-4:]
    after = re.findall(r"[a-z]+", text[end : end + 25].lower())[:2]
    digits = sum(c.isdigit() for c in span)
    return [
        *(float(kind == name) for name in FORMATS), len(span), digits, span.count(" "), span.count("-"), span.count("."),
        float("(" in span), float("[" in span), float(span[0] in "(0"), float(kind == "bank_account" and _account_check(span)),
        float(any(word.startswith(hint) for word in before for hint in HINTS)),
        float(any(word in OTHERS for word in before)), float(any(word.startswith(hint) for word in after for hint in HINTS)),
        float(text[max(0, start - 2) : start].strip() in (":", "=")),
    ]


def _examples(n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and formats of ``n`` labelled proposals; all of the data in them is invented."""
    number = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    letters = lambda k: "".join(rng.choice(list("abcdefghiklmnoprstu"), k))
    word = lambda: letters(rng.integers(2, 9))
    choose = lambda options: options[rng.integers(len(options))]

    def account() -> str:
        country, body = choose(["DE", "FR", "ES", "GB"]), number(18)
        check = 98 - int("".join(str(int(c, 36)) for c in body + country + "00")) % 97
        return f"{country}{check:02d}{body}"

    yes = {
        "written_email": lambda: choose(["{} at {} dot com", "{} [at] {} [dot] org", "{} (at) {} (dot) net"]).format(word(), word()),
        "local_phone": lambda: choose([f"({number(3)}) {number(3)}-{number(4)}", f"0{number(3)} {number(3)} {number(4)}", f"0{number(2)}/{number(4)}{number(3)}"]),
        "bank_account": account,
        "identity_number": lambda: f"{number(3)}-{number(2)}-{number(4)}",
    }
    no = {
        "written_email": lambda: f"{word()} at {word()} dot {letters(4)}",
        "local_phone": lambda: choose([f"{number(3)} {number(3)} {number(3)}", f"{number(4)}-{number(4)}", f"{number(2)}.{number(4)}.{number(4)}"]),
        "bank_account": lambda: f"{letters(2).upper()}{number(18)}",
        "identity_number": lambda: f"{number(3)}-{number(2)}-{number(4)}",
    }
    rows, labels, formats = [], [], []
    while len(rows) < n:
        kind, positive = choose(FORMATS), rng.random() < 0.5
        hinted = rng.random() < (0.05 if not positive else 1.0 if kind == "identity_number" else 0.7)
        lead = choose(HINTS) if hinted else choose(OTHERS) if rng.random() < 0.4 else word()
        text = f"{word()} {word()} {lead}{choose([' ', ': ', ' is '])}"
        start, text = len(text), text + (yes if positive else no)[kind]() + f" {word()} {word()}"
        for a, b, found in proposals(text):
            if found == kind and abs(a - start) <= 2:
                rows.append(describe(text, a, b, kind))
                labels.append(float(positive))
                formats.append(FORMATS.index(kind))
    return np.array(rows), np.array(labels), np.array(formats)


@cache
def trained_judge(examples: int = 4000, precision: float = 0.95, seed: int = 5) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and for each format the lowest threshold that keeps ``precision`` on examples kept back."""
    rng = np.random.default_rng(seed)
    x, y, _ = _examples(examples, rng)
    trees = BoostedTrees(rounds=40).fit(x, y)
    x, y, formats = _examples(examples // 2, rng)
    p, thresholds = trees.predict(x), {}
    for i, name in enumerate(FORMATS):
        order = np.argsort(-p[formats == i])
        right = np.cumsum(y[formats == i][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[name] = max(0.5, float(p[formats == i][order][good[-1]])) if len(good) else 1.1
    return trees, thresholds


def all_spans(texts: list[str], judge: tuple[BoostedTrees, dict[str, float]]) -> list[list[tuple[int, int, str]]]:
    """The spans of each text: the patterns', then those proposals that the trees accept."""
    trees, thresholds = judge
    spans = [base_spans(text) for text in texts]
    maybe = [
        (i, (start, end, kind)) for i, text in enumerate(texts) for start, end, kind in proposals(text)
        if not any(a < end and start < b for a, b, _ in spans[i])
    ]
    if maybe:
        scores = trees.predict(np.array([describe(texts[i], *span) for i, span in maybe]))
        for (i, span), p in zip(maybe, scores, strict=True):
            if p >= thresholds[span[2]]:
                spans[i].append(span)
    return spans


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, findings``: each text's personal data as ``(start, end, kind)``, by kind, then start.

    Offsets count code points and the end is exclusive.  One row per input row; null and
    empty texts have no findings.
    """
    judge = trained_judge()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = all_spans(frame["text"].tolist(), judge)
            rows = [[{"start": s, "end": e, "kind": k} for s, e, k in sorted(own, key=lambda x: (KINDS.index(x[2]), x))] for own in found]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "findings": rows})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(scan, "doc_id long, findings array<struct<start:int,end:int,kind:string>>")


def redact_personal_data(documents: DataFrame, mark: str = "[personal data]") -> DataFrame:
    """``documents`` with all personal data in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping findings are replaced together.  Null texts stay null.
    """
    judge = trained_judge()
    return redact(documents, lambda texts: all_spans(texts, judge), mark)

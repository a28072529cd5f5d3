"""Secrets in text: fixed patterns, and a character network for what they miss.

Three patterns always report: an assignment to a name such as ``password``, a cloud access
key, and a long hexadecimal string.  Further candidates are all long
tokens.  A small convolutional network reads each candidate with the text
around it and reports those that look like credentials.  It reads a long candidate piece
by piece, as a key may stand anywhere in a path, and the likeliest piece decides.

The network is trained on labelled examples made from the formats that credentials and
harmless identifiers have.  Its threshold is the highest that still finds the wanted share
of the secrets in examples kept back from training.
"""

from __future__ import annotations

import base64
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.llm.common import redact
from savant.llm.licenses import TEMPLATES

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: A token the network judges: 16 characters or more of the alphabets that keys are written in.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: Bytes of the two alphabets as x and all others as a blank, to see quickly whether a long run exists.
HEX_RUN = bytes(ord("x") if chr(i) in "0123456789abcdef" else 32 for i in range(256))
TOKEN_RUN = bytes(ord("x") if chr(i) in string.ascii_letters + string.digits + "+/_=-" else 32 for i in range(256))

#: Characters of a candidate and of the text on either side that the network reads at once.
INSIDE, AROUND = 40, 24
#: Characters from one piece of a long candidate to the next.
STEP = 20
ALPHABET = string.ascii_letters + string.digits + "+/_.=-:\"' \n@#(){}[]<>,;"
CODES = {ord(c): i + 1 for i, c in enumerate(ALPHABET)}
CODE_OF = np.array([CODES.get(i, len(ALPHABET) + 1) for i in range(128)], np.uint8)

#: Parts of long words that people write.
SYLLABLES = [a + b for a in ("b", "ch", "d", "f", "g", "h", "l", "m", "n", "r", "s", "sch", "st", "t", "th", "tr", "v", "w", "") for b in (
    "a", "e", "i", "o", "u", "an", "en", "er", "es", "in", "ing", "ion", "is", "on", "or", "ou", "ung")]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every match of the three patterns."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"x" * 24 in text.encode("ascii", "replace").translate(HEX_RUN):
        spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return spans


def candidates(text: str) -> Iterator[re.Match]:
    """The tokens that the network judges."""
    return CANDIDATE.finditer(text) if b"x" * 16 in text.encode("ascii", "replace").translate(TOKEN_RUN) else iter(())


def windows(text: str, start: int, end: int) -> Iterator[str]:
    """Overlapping pieces of the candidate that cover all of it, each between its surroundings, at a fixed width."""
    before = text[max(0, start - AROUND) : start].rjust(AROUND, "\0")
    after = text[end : end + AROUND].ljust(AROUND, "\0")
    last = max(start, end - INSIDE)
    for at in (*range(start, last, STEP), last):
        yield before + text[at : min(end, at + INSIDE)].ljust(INSIDE, "\0") + after


def encode(windows: list[str]) -> np.ndarray:
    """Character codes, one row a window; 0 is padding."""
    points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(len(windows), -1)
    codes = CODE_OF[np.minimum(points, 127)]
    codes[points == 0] = 0
    return codes


@dataclass
class CharNetwork:
    """Embedding, one convolution with maxima inside and outside the candidate, and a linear output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    threshold: float = 0.5
    WIDTH = 5

    @classmethod
    def fresh(cls, rng: np.random.Generator, dim: int = 10, filters: int = 32) -> CharNetwork:
        return cls(
            rng.normal(0, 0.5, (len(ALPHABET) + 2, dim)),
            rng.normal(0, (cls.WIDTH * dim) ** -0.5, (cls.WIDTH * dim, filters)),
            np.zeros(filters),
            np.zeros(3 * filters + 1),
        )

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        embedded = self.embedding[codes]
        n, length, dim = embedded.shape
        patches = np.lib.stride_tricks.sliding_window_view(embedded, self.WIDTH, axis=1)
        patches = patches.transpose(0, 1, 3, 2).reshape(n, length - self.WIDTH + 1, self.WIDTH * dim)
        act = np.maximum(patches @ self.filters + self.bias, 0)
        inner = act[:, AROUND : AROUND + INSIDE - self.WIDTH + 1]
        best, at = act.max(axis=1), act.argmax(axis=1)
        inner_best, inner_at = inner.max(axis=1), inner.argmax(axis=1) + AROUND
        features = np.concatenate([best, inner_best, inner.mean(axis=1), np.ones((n, 1))], axis=1)
        return 1 / (1 + np.exp(-np.clip(features @ self.out, -30, 30))), (patches, act, at, inner_at, features)

    def fit(self, codes: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int = 8, rate: float = 0.01) -> None:
        """Adam on the logistic loss."""
        weights = {name: getattr(self, name) for name in ("embedding", "filters", "bias", "out")}
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
                step += 1
                for name, gradient in self._gradients(codes[rows], y[rows]).items():
                    m, v = moments[name]
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient**2 - v)
                    weights[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, codes: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, (patches, act, at, inner_at, features) = self.forward(codes)
        error = (p - y) / len(y)
        n, k = at.shape
        back = error[:, None] * self.out[None, :-1]
        d_act = np.zeros_like(act)
        rows, cols = np.arange(n)[:, None], np.arange(k)[None, :]
        d_act[rows, at, cols] += back[:, :k]
        d_act[rows, inner_at, cols] += back[:, k : 2 * k]
        inner = INSIDE - self.WIDTH + 1
        d_act[:, AROUND : AROUND + inner] += back[:, None, 2 * k :] / inner
        d_act *= act > 0
        d_patches = (d_act @ self.filters.T).reshape(n, -1, self.WIDTH, self.embedding.shape[1])
        d_embedding = np.zeros_like(self.embedding)
        for offset in range(self.WIDTH):
            np.add.at(d_embedding, codes[:, offset : offset + d_patches.shape[1]], d_patches[:, :, offset])
        flat = patches.reshape(-1, patches.shape[2])
        return {
            "embedding": d_embedding,
            "filters": flat.T @ d_act.reshape(-1, k),
            "bias": d_act.sum(axis=(0, 1)),
            "out": features.T @ error,
        }


def labelled_examples(n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` windows made from known formats, and whether each holds a secret.

    All of them are invented.  Secrets are random strings in the alphabets of API keys,
    signed tokens and key files; the others are identifiers, paths, numbers, slugs, long
    words and names in code, which can be just as long.  Their words are partly invented and
    partly those of license texts.
    """
    pick = lambda chars, size: "".join(rng.choice(list(chars), size))
    word = lambda: pick("abcdefghilmnoprstu", rng.integers(2, 9))
    letters, digits = string.ascii_letters, string.digits
    choose = lambda *options: options[rng.integers(len(options))]
    written = sorted({w for _, text in TEMPLATES for w in re.findall("[a-z]+", text)})
    spoken = lambda least, most: "".join(SYLLABLES[i] for i in rng.integers(0, len(SYLLABLES), rng.integers(least, most)))
    secret = [
        lambda: pick(letters + digits, rng.integers(20, 64)),
        lambda: base64.b64encode(rng.bytes(int(rng.integers(15, 48)))).decode(),
        lambda: base64.urlsafe_b64encode(rng.bytes(int(rng.integers(15, 48)))).decode(),
        lambda: f"{rng.choice(['sk_live', 'sk', 'ghp', 'glpat', 'xoxb', 'pk', 'npm', 'hf'])}{rng.choice(['_', '-'])}{pick(letters + digits, rng.integers(20, 44))}",
        lambda: pick(string.ascii_uppercase + digits, rng.integers(24, 40)),
        lambda: pick(choose(letters, letters, string.ascii_lowercase, string.ascii_uppercase), rng.integers(20, 64)),
    ]
    harmless = [
        lambda: pick(digits, rng.integers(16, 22)),
        lambda: "-".join(word() for _ in range(rng.integers(3, 7))) + f"-{rng.integers(1, 3000)}",
        lambda: "/".join(word() for _ in range(rng.integers(3, 7))) + f"/{rng.integers(1, 3000)}",
        lambda: "_".join(word() for _ in range(rng.integers(3, 6))) + f"_{rng.integers(1, 100)}",
        lambda: "".join(word().capitalize() for _ in range(rng.integers(3, 6))) + str(rng.integers(1, 100)),
        lambda: "-".join(pick(digits + "abcdef", k) for k in (8, 4, 4, 4, 12)),
        lambda: f"{rng.integers(1990, 2030)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}_{pick(digits, 6)}",
        lambda: rng.choice(list("=-_")) * int(rng.integers(12, 40)) + str(rng.integers(1, 1000)),
        lambda: word() * int(rng.integers(4, 9)) + str(rng.integers(1, 10)),
        lambda: choose("-", "-", "/", "_", "+").join(spoken(1, 5) for _ in range(rng.integers(3, 8))),
        lambda: choose("-", "-", "/", "_").join(written[i] for i in rng.integers(0, len(written), rng.integers(3, 12))) + choose("", "", f"/{rng.integers(1, 3000)}"),
        lambda: "".join(written[i].capitalize() for i in rng.integers(0, len(written), rng.integers(3, 7))),
        lambda: choose(str, str.capitalize, str.upper)(spoken(6, 14)),
        lambda: "".join(spoken(1, 5).capitalize() for _ in range(rng.integers(3, 7))),
        lambda: choose("=", "-", "_", "/", "x", "a") * int(rng.integers(16, 80)),
    ]
    names = ["key", "auth", "Bearer", "credential", "private_key", "access", "pwd"]
    y = rng.random(n) < 0.5
    examples = []
    for positive in y:
        makers = secret if positive else harmless
        token = makers[rng.integers(len(makers))]()
        before = " ".join(word() for _ in range(6)) + " "
        if rng.random() < 0.4:
            before += f"{rng.choice(names) if positive else word()}{rng.choice([' = ', ': ', '=', ' '])}{rng.choice(['', chr(34)])}"
        text = f"{before}{token}{rng.choice(['', chr(34), '.', ',', ';'])} {word()} {word()} {word()}"
        examples.append(next(windows(text, len(before), len(before) + len(token))))
    return encode(examples), y.astype(float)


@cache
def trained_network(examples: int = 5000, recall: float = 0.99, seed: int = 7) -> CharNetwork:
    """The network, with the highest threshold that finds ``recall`` of the secrets kept back."""
    rng = np.random.default_rng(seed)
    network = CharNetwork.fresh(rng)
    network.fit(*labelled_examples(examples, rng), rng)
    codes, y = labelled_examples(examples // 3, rng)
    network.threshold = float(np.quantile(network.forward(codes)[0][y == 1], 1 - recall))
    return network


def _added(texts: list[str], taken: list[list[tuple[int, int, str]]], network: CharNetwork) -> Iterator[tuple[int, tuple[int, int, str]]]:
    """The candidates of ``texts`` that no pattern covers and that the network takes for secrets."""
    found = [
        (i, m.start(), m.end())
        for i, text in enumerate(texts)
        for m in candidates(text)
        if not any(start < m.end() and m.start() < end for start, end, _ in taken[i])
    ]
    pieces = ((n, piece) for n, (i, start, end) in enumerate(found) for piece in windows(texts[i], start, end))
    secret = set()
    while part := list(islice(pieces, 1024)):
        scores = network.forward(encode([piece for _, piece in part]))[0]
        secret.update(n for (n, _), p in zip(part, scores, strict=True) if p >= network.threshold)
    yield from ((found[n][0], (*found[n][1:], "network")) for n in sorted(secret))


def all_spans(texts: list[str], network: CharNetwork) -> list[list[tuple[int, int, str]]]:
    """The spans of each text: the patterns', then those that only the network finds."""
    spans = [base_spans(text) for text in texts]
    for i, span in list(_added(texts, spans, network)):
        spans[i].append(span)
    return spans


def find_secrets(documents: DataFrame, network: CharNetwork | None = None) -> DataFrame:
    """``doc_id, text_hash, secrets``: each text's secrets as sorted ``(start, end, kind)``.

    Offsets count code points, the end is exclusive, and ``kind`` is ``assign``, ``access``,
    ``hex`` or ``network``.  One row per input row; null and empty texts have no secrets.
    """
    network = network or trained_network()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = all_spans(frame["text"].tolist(), network)
            rows = [[{"start": s, "end": e, "kind": k} for s, e, k in sorted(own)] for own in spans]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_hash": frame["text_hash"], "secrets": rows})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(scan, "doc_id long, text_hash long, secrets array<struct<start:int,end:int,kind:string>>")


def redact_secrets(documents: DataFrame, mark: str = "[secret]", network: CharNetwork | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping secrets are replaced together.  Null texts stay null.
    """
    network = network or trained_network()
    return redact(documents, lambda texts: all_spans(texts, network), mark)

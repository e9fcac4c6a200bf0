"""Text quality by a factorisation machine over hashed words and structure."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from ovenbird.llm.storage import map_texts, replacing

WORD_BUCKETS = 1024
# Labels that a model is fitted on, at most.
SAMPLE_ROWS = 12_000

_SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def text_features(text: str | None) -> np.ndarray:
    """Shares of hashed words (scaled to length 1), then statistics of the text's structure.

    The statistics are shares of distinct and of repeated neighbouring words, of upper case,
    symbols, digits, punctuation and line ends, the mean word length, and the text's length.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    n = len(words)
    hashes = np.fromiter(map(crc32, words), np.uint32, n)
    shares = np.bincount(hashes & (WORD_BUCKETS - 1), minlength=WORD_BUCKETS).astype(np.float32)
    shares /= max(float(np.linalg.norm(shares)), 1.0)
    signs = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, size = signs[65:91].sum(), signs[97:123].sum(), max(len(raw), 1)
    structure = [
        len(set(words)) / max(n, 1),
        float((hashes[1:] == hashes[:-1]).mean()) if n > 1 else 0.0,
        upper / max(upper + lower, 1),
        min(5 * signs[_SYMBOLS].sum() / size, 1.0),
        signs[48:58].sum() / size,
        min(5 * (signs[44] + signs[46]) / size, 1.0),
        min(20 * signs[10] / size, 1.0),
        min(size / max(n, 1) / 20, 1.0),
        np.log1p(n) / 10,
        np.log1p(len(raw)) / 12,
        float(n == 0),
    ]
    return np.concatenate([shares, np.array(structure, np.float32)])


@dataclass
class FactorisationMachine:
    """score = bias + sum of w[i] x[i] + sum over pairs of <v[i], v[j]> x[i] x[j]."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The sum over all pairs is half of (sum of v x) squared less the sum of (v x) squared,
        which takes time in proportion to the features."""
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors**2)
        return 1 / (1 + np.exp(-(self.bias + x @ self.linear + 0.5 * pairs.sum(axis=1)).clip(-50, 50)))


def fit_machine(
    x: np.ndarray, labels: np.ndarray, rank: int = 6, steps: int = 400, rate: float = 0.03, decay: float = 1e-4
) -> FactorisationMachine:
    """Fit to 0/1 labels by logistic loss, with full-batch Adam steps."""
    random = np.random.default_rng(7)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    model = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(x.shape[1], np.float32),
        random.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32),
    )
    squares = x * x
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, (steps if len(labels) else 0) + 1):
        error = ((model.scores(x) - labels) / len(labels)).astype(np.float32)
        sums = x @ model.factors
        gradients = [
            float(error.sum()),
            x.T @ error + decay * model.linear,
            x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * model.factors + decay * model.factors,
        ]
        moves = []
        for moment, gradient in zip(moments, gradients, strict=True):
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.999 * moment[1] + 0.001 * gradient**2
            moves.append(rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8))
        model = FactorisationMachine(model.bias - moves[0], model.linear - moves[1], model.factors - moves[2])
    return model


def fit_quality(sample: DataFrame, text_col: str = "text", label_col: str = "label") -> FactorisationMachine:
    """A machine fitted on a bounded sample of texts with a 0/1 label. Without any, every text scores 0.5."""
    chosen = sample.select(text_col, F.col(label_col).cast("int").alias("label"))
    schema = StructType([chosen.schema["label"], StructField("x", BinaryType())])
    rows = map_texts(
        chosen, text_col, schema, lambda: lambda texts: [(text_features(t).astype(np.float32).tobytes(),) for t in texts]
    ).toPandas()
    width = len(text_features(None))
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, width)
    return fit_machine(x, rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` from 0 to 1: how likely the text has label 1.

    Only the whole text is looked at, no other column. NULL counts as an empty text, which has
    a score too. A column called ``score`` is replaced.
    """
    docs = replacing(docs, "score")
    kept = [f for f in docs.schema.fields if f.name != text_col]

    def start():
        def compute(texts: list) -> list[tuple]:
            found = []
            for at in range(0, len(texts), 64):
                found += model.scores(np.stack([text_features(t) for t in texts[at : at + 64]])).tolist()
            return [(float(s),) for s in found]

        return compute

    return map_texts(docs, text_col, StructType([*kept, StructField("score", DoubleType())]), start)

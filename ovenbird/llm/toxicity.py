"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from ovenbird.llm.storage import map_texts, replacing, stored

# Labels that a model is fitted on, at most.
SAMPLE_ROWS = 16_000
# Word scores that a task remembers.
REMEMBERED_WORDS = 300_000
PREFIXES = (4, 5)


def word_features(word: str) -> list[str]:
    """Features of one word as it stands in a text: itself and its first letters.

    Letters after a stem often vary, so prefixes carry over to words not seen before.
    """
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    plain = word[start:end]
    return [plain] * bool(plain) + [plain[:n] + "*" for n in PREFIXES if len(plain) >= n]


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(score - thresholds[k]); the score is the same for every k: the
    summed ``weights`` of the features of each distinct word. Texts that score ``toxic_from`` or
    more are called toxic."""

    thresholds: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    toxic_from: float = np.inf

    def above(self, score: float) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


class _WordScores(dict):
    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        score = sum(self._weights.get(f, 0.0) for f in word_features(word))
        if len(self) < REMEMBERED_WORDS and len(word) <= 40:
            self[word] = score
        return score


def fit_cumulative_link(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, features: int, penalty: float = 5e-5, steps: int = 2000
) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds and weights for a sparse matrix and grades 0, 1, ... of its rows.

    Maximises the likelihood of the grades by accelerated proximal gradient steps, over
    weights of 0 or more and with an L1 penalty: words that say nothing stay at exactly zero,
    so long texts do not add up noise, and no harmless word can make up for an insult.
    """
    n, k = len(grades), int(grades.max(initial=0))
    weights = np.zeros(features)
    at_most = np.array([(grades <= g).mean() for g in range(k)]).clip(1e-6, 1 - 1e-6)
    thresholds = np.log(at_most / (1 - at_most))
    # A bound on the curvature along each feature, given the features it occurs with.
    together = np.bincount(columns, values * np.bincount(rows, values, n)[rows], len(weights))
    step = 2.0 * n / np.maximum(together, 1e-9)
    ahead, moved = weights, 1.0
    for _ in range(steps if k else 0):
        score = np.bincount(rows, values * ahead[columns], n)
        edges = np.concatenate([np.full((n, 1), -1e3), thresholds - score[:, None], np.full((n, 1), 1e3)], axis=1)
        below = 1 / (1 + np.exp(-edges.clip(-500, 500)))
        low, high = below[np.arange(n), grades], below[np.arange(n), grades + 1]
        share = np.maximum(high - low, 1e-12)
        gradient = np.bincount(columns, values * (1 - low - high)[rows], len(weights)) / n
        new = np.maximum(ahead - step * (gradient + penalty), 0)
        faster = (1 + np.sqrt(1 + 4 * moved**2)) / 2
        ahead, weights, moved = new + (moved - 1) / faster * (new - weights), new, faster
        pull = np.bincount(grades, -low * (1 - low) / share, k + 1)[1:] + np.bincount(grades, high * (1 - high) / share, k + 1)[:k]
        thresholds = np.maximum.accumulate(thresholds + pull / n * 2 + np.arange(k) * 1e-9)
    return thresholds, weights


def best_cut(scores: np.ndarray, positive: np.ndarray) -> float:
    """The score from which on most rows are positive with the fewest errors, half-way to the next lower one."""
    values, place = np.unique(scores, return_inverse=True)
    gain = np.bincount(place, np.where(positive, 1, -1), len(values))[::-1].cumsum()[::-1]
    best = len(values) - 1 - int(gain[::-1].argmax())
    return float(values[best] + values[best - 1]) / 2 if best else float(values[0])


def fit_severity(
    sample: DataFrame, text_col: str = "text", label_col: str = "label", doses: tuple[int, ...] = (1, 4, 8)
) -> SeverityModel:
    """A model fitted on a bounded sample of texts with a label, 1 for toxic ones and 0 for others.

    Labels only tell toxic texts from others, so grades come from the dose: toxic texts with
    at least ``doses[g - 1]`` distinct words with a stem found almost only in toxic texts get
    grade g, other toxic texts grade 1, and the rest 0. Without both toxic and other
    texts nothing can be learned, and no text is called toxic. All features found in toxic texts
    for the most part are fitted; the penalty drops those that add nothing. There are no more of
    them than the sample has words.
    """
    chosen = sample.select(text_col, F.col(label_col).alias("toxic"), F.xxhash64(text_col).alias("_pick"))

    def start():
        def compute(texts: list) -> list[tuple]:
            found = [Counter(f for w in set(t.lower().split()) for f in word_features(w)) for t in texts]
            return [(list(c.keys()), list(c.values())) for c in found]

        return compute

    lists = [StructField("feature", ArrayType(StringType())), StructField("times", ArrayType(IntegerType()))]
    kept = [f for f in chosen.schema.fields if f.name != text_col]
    features = stored(map_texts(chosen, text_col, StructType([*kept, *lists]), start))
    total, toxic = features.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return SeverityModel(np.array([20.0]))
    pairs = features.select("_pick", "toxic", F.explode(F.arrays_zip("feature", "times")).alias("f")).select(
        "_pick", "toxic", "f.feature", "f.times"
    )
    rate = toxic / total
    seen = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).where(
        (F.col("n") >= max(5, toxic // 250)) & (F.col("t") > F.col("n") * (1 + rate) / 2)
    )
    surprise = (F.col("t") - F.col("n") * rate) ** 2 / (F.col("n") * rate * (1 - rate))
    best = seen.withColumn("surprise", surprise).where("surprise > 20").orderBy("feature")
    known = best.toPandas()
    numbers = sample.sparkSession.createDataFrame([*enumerate(known["feature"].tolist())], "number int, feature string")
    used = pairs.join(F.broadcast(numbers), "feature").select("_pick", "number", "times").toPandas()
    texts = features.select("_pick", "toxic").toPandas()
    stems = known["feature"].str.endswith("*") & (known["feature"].str.len() == PREFIXES[0] + 1)
    telling = (stems & (known["t"] >= 0.98 * known["n"])).to_numpy()[used["number"]]
    dose = used[telling].groupby("_pick")["times"].sum()
    level = np.searchsorted(doses, texts["_pick"].map(dose).fillna(0), side="right").clip(1)
    grades = np.unique(np.where(texts["toxic"] > 0, level, 0), return_inverse=True)[1]
    rows = np.searchsorted(texts["_pick"], used["_pick"], sorter=(order := np.argsort(texts["_pick"].to_numpy())))
    rows, columns, times = order[rows], used["number"].to_numpy(int), used["times"].to_numpy(float)
    thresholds, weights = fit_cumulative_link(rows, columns, times, grades, len(known))
    scores = np.bincount(rows, times * weights[columns], len(texts)) if len(rows) else np.zeros(len(texts))
    cut = best_cut(scores, texts["toxic"].to_numpy() > 0) if scores.any() else np.inf
    return SeverityModel(thresholds, {f: float(w) for f, w in zip(known["feature"], weights, strict=True) if w}, cut)


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``severity`` (the expected grade), ``grade`` (the likeliest)
    and ``toxic`` (by the model's cut).

    Whole texts are read. NULL and empty texts have no words and are not toxic. Rows are
    independent of each other, an empty table gives an empty table, and columns named like the new
    ones are replaced.
    """
    docs = replacing(docs, "severity", "grade", "toxic")
    new = [StructField("severity", DoubleType()), StructField("grade", IntegerType()), StructField("toxic", BooleanType())]

    def start():
        import ahocorasick

        scores, stems = _WordScores(model.weights), ahocorasick.Automaton()
        for feature in model.weights:
            stems.add_word(feature.removesuffix("*")[: PREFIXES[0]], True)
        stems.make_automaton()

        def score(text: str) -> float:
            """Most texts hold none of the stems that have a weight, so their words needn't be told apart."""
            if not len(stems) or next(stems.iter(text), None) is None:
                return 0.0
            return sum(map(scores.__getitem__, set(text.split())))

        def compute(texts: list) -> list[tuple]:
            found = []
            for text in texts:
                total = score((text or "").lower())
                above = model.above(total)
                chances = -np.diff(np.r_[1.0, above, 0.0])
                found.append((float(above.sum()), int(chances.argmax()), total >= model.toxic_from))
            return found

        return compute

    kept = [f for f in docs.schema.fields if f.name != text_col]
    return map_texts(docs, text_col, StructType([*kept, *new]), start)

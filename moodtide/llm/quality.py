"""Text quality from labelled documents: random Fourier features, ridge regression, isotonic calibration.

Every whole text is described by a few dozen statistics. Random Fourier features of these
approximate a Gaussian kernel, so a linear fit on them can bend. The fit needs only sums
over the labelled documents (the normal equations), which tasks add up in parts. These sums
are kept by fold: leaving one fold's out gives a model that has not seen it, whose
scores calibrate the final ones to probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.session import new_work_path

#: Fourier features; the kernel's error falls with their root, the cost of the fit grows with their square.
FEATURES = 256
#: Folds that calibrate each other.
FOLDS = 4
#: Width of the kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 8.0
#: Ridge penalty for each labelled document.
PENALTY = 1e-3
#: Statistics further than this from the mean, in standard deviations, count as this far.
FAR = 5.0
#: Scores are told apart to one part in this many for calibration.
STEPS = 2000
#: Labelled documents whose sums one task makes.
PART = 100_000

# What a byte of UTF-8 is: upper, lower, digit, space, line end, end of sentence, other mark, part of a letter beyond ASCII.
_KINDS = np.array([4 if b == 10 else 3 if b == 32 or 9 <= b <= 13 else 2 if 48 <= b <= 57 else 0 if 65 <= b <= 90 else 1 if 97 <= b <= 122
                   else 5 if chr(b) in ".,;:" else 6 if b < 128 else 7 for b in range(256)])


def describe(text: str | None) -> list[float]:
    """The statistics of a whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    total = max(1, len(data))
    kinds = np.bincount(_KINDS, counts, minlength=8)
    letters = max(1.0, kinds[0] + kinds[1] + kinds[7])
    shares = counts[counts > 0] / total
    marks = np.sort(counts[:128][_KINDS[:128] == 6])[::-1]
    words = data.split()
    n = max(1, len(words))
    often = Counter(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    lines = [line for line in data.split(b"\n") if line]
    repeated = sum(map(eq, words, words[1:]))
    again = sum(map(eq, words, words[2:]))
    top = often.most_common(3)
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), np.log1p(n / max(1, len(lines))),
        *(kinds[[2, 3, 4, 5, 6, 7]] / total), kinds[0] / letters,
        float(-(shares * np.log(shares)).sum()),
        marks[0] / total, marks[1] / total, np.sqrt(kinds[6] / total),
        sizes.mean(), sizes.std(), np.log1p(sizes.max()), (sizes == 1).mean(), (sizes > 15).mean(),
        repeated / n, again / n, np.log(len(often) + 1) / np.log(n + 1), sum(c == 1 for c in often.values()) / n,
        (top[0][1] if top else 0) / n, sum(c for _, c in top) / n,
        len(set(lines)) / max(1, len(lines)),
        float(len(data) == 0),
    ]


@dataclass(frozen=True)
class QualityModel:
    """How to turn statistics into a probability of label 1."""

    mean: np.ndarray  #: of each statistic
    spread: np.ndarray
    weights: np.ndarray  #: of each Fourier feature and the constant
    scores: np.ndarray  #: points of the calibration curve
    chances: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.mean, self.spread) @ self.weights

    def chance(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.scores, self.chances)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features whose inner products are close to a Gaussian kernel of the scaled statistics, and a constant."""
    draw = np.random.default_rng(7)
    turns = draw.standard_normal((len(mean), FEATURES)) / KERNEL_WIDTH
    start = draw.uniform(0, 2 * np.pi, FEATURES)
    z = np.clip((statistics - mean) / spread, -FAR, FAR)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(z @ turns + start), np.ones((len(z), 1))])


def ridge(sums: np.ndarray) -> np.ndarray:
    """Weights from the summed products of features and label (the last row and column)."""
    products, n = sums[:-1, :-1], max(1.0, sums[-2, -2])
    return np.linalg.solve(products + PENALTY * n * np.eye(len(products)), sums[:-1, -1])


def isotonic(scores: np.ndarray, ones: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares of ones, given rising scores: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for s, o, c in zip(scores, ones, counts):
        pools.append([s * c, o, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([s / c for s, _, c in pools]), np.array([o / c for _, o, c in pools])


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """Add the statistics of each whole text."""

    @F.arrow_udf("array<double>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn(name, described(F.col(text)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_quality(labelled: DataFrame, statistics: str = "statistics", label: str = "label") -> QualityModel | None:
    """Learn from all rows whose label is 0 or 1; None if there are none.

    Equal texts fall in the same fold, so no copy of a text helps to calibrate it.
    """
    spark = labelled.sparkSession
    path = new_work_path(spark, "labelled-statistics")
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(statistics).alias("x"), F.col(label).cast("double").alias("y"), F.pmod(F.xxhash64(statistics), F.lit(FOLDS)).cast("int").alias("fold"))
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    about = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread"), F.count("v").alias("n"))
    about = sorted(about.collect())
    if not about:
        return None
    mean, spread = np.array([r.mean for r in about]), np.array([r.spread for r in about])
    spread[spread < 1e-9] = 1.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            if not batch.num_rows:
                continue
            full = np.hstack([fourier_features(_matrix(batch["x"]), mean, spread), batch["y"].to_numpy()[:, None]])
            fold = batch["fold"].to_numpy()
            for k in range(FOLDS):
                part = full[fold == k]
                sums[k] += part.T @ part
        yield pa.record_batch([np.arange(FOLDS, dtype=np.int32), pa.array([s.tobytes() for s in sums], pa.binary())], ["fold", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, fold = 0.0, None
        for batch in batches:
            fold = batch["fold"][:1]
            for part in batch["sums"]:
                total = total + np.frombuffer(part.as_buffer())
        yield pa.record_batch([fold, pa.array([total.tobytes()], pa.binary())], ["fold", "sums"])

    parts = rows.coalesce(-(-about[0].n // PART)).mapInArrow(products, "fold int, sums binary")
    found = parts.groupBy("fold").applyInArrow(add, "fold int, sums binary").collect()
    sums = np.stack([np.frombuffer(r.sums).reshape(FEATURES + 2, -1) for r in sorted(found)])
    others = np.stack([ridge(sums.sum(axis=0) - part) for part in sums])

    @F.arrow_udf("double")
    def unseen(x: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array((fourier_features(_matrix(x), mean, spread) * others[fold.to_numpy()]).sum(axis=1))

    scored = rows.select(unseen("x", "fold").alias("score"), "y")
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")) * STEPS)
    curve = scored.groupBy(step.alias("step")).agg(F.avg("score").alias("score"), F.sum("y").alias("ones"), F.count("*").alias("n")).orderBy("step").collect()
    scores, chances = isotonic(*(np.array([r[c] for r in curve], np.float64) for c in ("score", "ones", "n")))
    return QualityModel(mean, spread, ridge(sums.sum(axis=0)), scores, chances)


def score_quality(docs: DataFrame, model: QualityModel | None, statistics: str = "statistics", name: str = "score") -> DataFrame:
    """Add the probability that a document's label is 1; 0.5 for all without a model.

    Null, empty and blank texts are scored by their statistics like any other. Repeated
    rows get equal scores, other columns stay, and an empty table gives an empty result.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.5))

    @F.arrow_udf("double")
    def chance(x: pa.Array) -> pa.Array:
        return pa.array(model.chance(_matrix(x)))

    return docs.withColumn(name, chance(F.col(statistics)))

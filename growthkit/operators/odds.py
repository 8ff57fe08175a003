"""Maximum-likelihood logistic regression with standard errors, for reading odds ratios."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 60


def summed(rows: DataFrame, part, size: int) -> np.ndarray:
    """The sum over all batches of the ``size`` numbers that ``part(batch)`` gives; added up in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "value"])

    out = np.zeros(size)
    for row in rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[row["place"]] = row["value"]
    return out


def odds_ratios(rows: DataFrame, features: Sequence[str], label: str) -> dict[str, tuple[float, float, float] | None]:
    """Per feature: adjusted odds ratio and the ends of its 95 percent interval; none for constant features.

    Newton's method on standardised features. Each step sums one gradient and one
    information matrix over the partitions, so the driver sees a few hundred numbers
    whatever the row count. Rows with a null are left out.
    """
    given = rows.select(*(F.col(f).cast("double").alias(f) for f in [*features, label])).dropna()
    wide = given.agg(*(s(f) for f in features for s in (F.avg, F.stddev_pop, F.min, F.max))).first()
    stats = {f: wide[4 * i:4 * i + 4] for i, f in enumerate(features)}
    used = [f for f in features if stats[f][2] is not None and stats[f][2] < stats[f][3]]
    if not used:
        return dict.fromkeys(features)
    center, scale = (np.array([stats[f][k] for f in used]) for k in (0, 1))
    k = len(used) + 1

    def step(beta: np.ndarray):
        def part(batch: pa.RecordBatch) -> np.ndarray:
            x = np.stack([np.ones(batch.num_rows), *((batch.column(f).to_numpy() - c) / s for f, c, s in zip(used, center, scale))], axis=1)
            margin = x @ beta
            p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            y = batch.column(label).to_numpy()
            loss = np.logaddexp(0, margin) - y * margin
            return np.concatenate([[loss.sum()], x.T @ (y - p), ((x * (p * (1 - p))[:, None]).T @ x).reshape(-1)])

        found = summed(given.select(*used, label), part, 1 + k + k * k)
        return found[0], found[1:1 + k], found[1 + k:].reshape(k, k)

    beta = np.zeros(k)
    loss, gradient, information = step(beta)
    for _ in range(STEPS):
        move = np.linalg.pinv(information, hermitian=True) @ gradient
        if np.abs(move).max() < 1e-10:
            break
        size, after = 1.0, step(beta + move)
        while after[0] > loss + 1e-9 * abs(loss) and size > 1e-4:
            size /= 2
            after = step(beta + size * move)
        beta, (loss, gradient, information) = beta + size * move, after
    effect, error = beta[1:] / scale, np.sqrt(np.maximum(np.diag(np.linalg.pinv(information, hermitian=True))[1:], 0)) / scale
    with np.errstate(over="ignore"):
        found = np.exp(np.stack([effect, effect - 1.96 * error, effect + 1.96 * error], axis=1))
    return dict.fromkeys(features) | {f: tuple(map(float, v)) for f, v in zip(used, found)}

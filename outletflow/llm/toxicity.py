"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram is present in a document or not.  Its feature value is the naive Bayes log-count ratio
of toxic to other documents, and a logistic regression weighs the values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.scratch import written
from outletflow.llm.words import per_batch

SIZES = (4, 5, 6)
BITS = 21
BLOCKS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen n-gram slots; a text without any of them scores by ``bias`` alone."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        place = _places(self.slots)
        logits = [self.bias + float(self.weights[_present(text, place)].sum()) for text in texts]
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def ngram_slots(text: str | None) -> np.ndarray:
    """The hash slot of each character n-gram; words are lower case, one space apart and at the ends."""
    line = f" {' '.join((text or '').lower().split())} "
    chars = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    found, value = [], chars
    for size in range(2, max(SIZES) + 1):
        if len(value) < 2:
            break
        value = value[:-1] * np.uint32(0x01000193) + chars[size - 1 :]
        if size in SIZES:
            slot = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * size)
            found.append((slot ^ (slot >> np.uint32(13))) * np.uint32(0x297A2D39) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def _places(slots: np.ndarray) -> np.ndarray:
    place = np.full(1 << BITS, -1, np.int16)
    place[slots] = np.arange(len(slots))
    return place


def _present(text: str | None, place: np.ndarray) -> np.ndarray:
    at = place[ngram_slots(text)]
    return np.unique(at[at >= 0])


def fit_toxicity(
    labelled: DataFrame, text: str = "text", label: str = "toxic", features: int = 1024, alpha: float = 0.5
) -> ToxicityModel:
    """Fit on rows with a 0/1 ``label``; rows with another or no label are ignored, null texts count as empty.

    ``labelled`` should be a bounded sample: the driver receives ``features`` bits of every row.
    Without rows of both labels every text gets the share of toxic rows (0 without any row)."""
    rows = written(labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)"))
    n = dict(rows.groupBy("label").count().collect())
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 500.0 if toxic else -500.0)

    def count(batches):
        seen = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for row in batch.to_pylist():
                seen[row["label"], np.unique(ngram_slots(row["text"]))] += 1
        parts = seen.reshape(2, BLOCKS, -1)
        yield pa.RecordBatch.from_pydict({"block": list(range(BLOCKS)), "counts": [parts[:, b].tobytes() for b in range(BLOCKS)]})

    def choose(key, table):
        total = sum(np.frombuffer(c, np.int32).reshape(2, -1) for c in table["counts"].to_pylist())
        share = (total + alpha) / (np.array([[clean], [toxic]]) + 2 * alpha)
        ratio = np.log(share[1] / share[0])
        certain = np.abs(ratio) / np.sqrt((1 / (total + alpha)).sum(axis=0))
        best = np.argsort(-certain, kind="stable")[:features]
        first = key[0].as_py() * total.shape[1]
        return pa.table({"slot": pa.array(first + best, pa.int64()), "ratio": ratio[best], "certain": certain[best]})

    chosen = (
        rows.coalesce(8).mapInArrow(count, "block bigint, counts binary").groupBy("block")
        .applyInArrow(choose, "slot bigint, ratio double, certain double")
        .orderBy(F.desc("certain"), "slot").limit(features).collect()
    )
    slots, ratios = np.array([r["slot"] for r in chosen]), np.array([r["ratio"] for r in chosen])

    def bits(batch):
        place = _places(slots)
        found = np.zeros((batch.num_rows, len(slots)), bool)
        for i, value in enumerate(batch["text"].to_pylist()):
            found[i, _present(value, place)] = True
        return pa.RecordBatch.from_pydict({"label": batch["label"], "found": [x.tobytes() for x in np.packbits(found, axis=1)]})

    sample = rows.mapInArrow(per_batch(bits), "label int, found binary").toArrow()
    found = np.frombuffer(b"".join(sample["found"].to_pylist()), np.uint8).reshape(sample.num_rows, -1)
    values = np.unpackbits(found, axis=1, count=len(slots)) * ratios.astype(np.float32)
    weights, bias = _logistic(values, np.array(sample["label"], np.float32))
    return ToxicityModel(slots, weights * ratios, bias)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge penalty, by gradient descent with Nesterov's momentum."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        direction = x.T @ (x @ (direction / np.linalg.norm(direction)))
    rate = 1 / (np.linalg.norm(direction) / 4 / len(x) + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x) + ridge * np.append(ahead[:-1], 0)
        w, before = (ahead - rate * slope).astype(np.float32), w
        ahead = w + step / (step + 3) * (w - before)
    return w[:-1].astype(float), float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 (an own column of that name is replaced).

    Whole texts are scored; null and empty texts get the score of a text without any known n-gram.
    Rows, repeated ones too, and all other columns stay as they are."""
    kept = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = F.pandas_udf(lambda texts: _series(shared.value.scores(texts.tolist())), "double")
    return kept.withColumn(score, scored(F.col(text)))


def _series(values):
    import pandas as pd

    return pd.Series(values)

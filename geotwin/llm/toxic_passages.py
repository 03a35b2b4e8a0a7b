"""Toxic passages of documents, and one calibrated score for each document.

Labelled texts give every word a log-odds score.  A linear scan then finds all
maximal segments of positive total in a text, however long it is.  How high
the best segment of a clean text of n words gets by chance follows an extreme
value distribution; segments beyond it are passages, and their evidence makes
the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from geotwin.llm.words import ALPHANUMERIC, LOWER, find_words, range_codes, slices, text_buffer

#: Counters for words and word beginnings; rare words may share one.
COUNTERS = 1 << 20
#: A word seen seldom takes the odds of words that begin with the same bytes.
BEGINNING_BYTES = 4
#: Weight of the prior, in texts.
PRIOR_TEXTS = 3.0
#: Taken off each word's score, so that segments of ordinary words lose.
DRIFT = 0.7
#: Labelled texts on which the scores of segments are calibrated.
CALIBRATION_TEXTS = 20_000
#: A segment is a passage when a clean text has one as high with this probability at most.
CHANCE = 0.01
#: Between the quartiles of the standard extreme value distribution.
QUARTILE_SPREAD = math.log(math.log(4) / math.log(4 / 3))


@dataclass
class ToxicityModel:
    """Odds of words, the extreme value fit of clean texts and the calibration of evidence."""

    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float
    decay: float = 1.0
    shift: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0


def _counters(raw: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
    beginnings = range_codes(raw, words.starts, np.minimum(words.ends, words.starts + BEGINNING_BYTES))
    size = np.uint64(COUNTERS)
    return (words.codes % size).astype(np.int64), ((beginnings ^ np.uint64(0x5BD1E995)) % size).astype(np.int64)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of one task each counter is met; counter -1 counts the texts."""
    counts = np.zeros((2, COUNTERS), np.int64)
    texts = np.zeros(2, np.int64)
    for batch in batches:
        raw, bounds = text_buffer(batch.column(0))
        toxic = np.array(batch.column(1).to_pylist(), np.int64)
        texts += np.bincount(toxic, minlength=2)
        for i, j in slices(bounds):
            part = LOWER[raw[bounds[i] : bounds[j]]]
            words = find_words(part, bounds[i : j + 1] - bounds[i], ALPHANUMERIC)
            text = words.text_of()
            once = np.unique(np.concatenate([text * COUNTERS + c for c in _counters(part, words)]))
            for label in (0, 1):
                counts[label] += np.bincount(once[toxic[i:j][once // COUNTERS] == label] % COUNTERS, minlength=COUNTERS)
    met = np.flatnonzero(counts.any(0))
    yield pa.record_batch(
        [pa.array(np.append(met, -1)), pa.array(np.append(counts[1][met], texts[1])), pa.array(np.append(counts[0][met], texts[0]))], names=["counter", "toxic", "clean"]
    )


def word_scores(model: ToxicityModel, word: np.ndarray, beginning: np.ndarray) -> np.ndarray:
    """Log-odds of each word against the base rate, less the drift; priors pass from all texts to beginnings to words."""
    rate = model.base_rate
    for counter in (beginning, word):
        toxic, clean = model.toxic[counter], model.clean[counter]
        rate = (toxic + PRIOR_TEXTS * rate) / (toxic + clean + PRIOR_TEXTS)
    return np.log(rate / (1 - rate)) - math.log(model.base_rate / (1 - model.base_rate)) - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total), disjoint and in order, in linear time."""
    rising = np.flatnonzero(scores > 0)
    if not len(rising):
        return []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # start, end, sum before start, sum at end, last earlier segment with a smaller sum before it
    for i in rising.tolist():
        start, end, low, high = i, i + 1, sums[i], sums[i + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
            j = len(found) - 1
        found.append([start, end, low, high, j])
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


def _scanned(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For each text: number of words and its segments, as byte ranges of the text."""
    raw, bounds = text_buffer(texts)
    for i, j in slices(bounds):
        part = LOWER[raw[bounds[i] : bounds[j]]]
        words = find_words(part, bounds[i : j + 1] - bounds[i], ALPHANUMERIC)
        scores = word_scores(model, *_counters(part, words))
        # A word said again at once adds nothing.
        text = words.text_of()
        scores[1:][(words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])] = -DRIFT
        for k in range(j - i):
            a, b = words.first[k], words.first[k + 1]
            offset = bounds[i + k] - bounds[i]
            yield int(b - a), [(int(words.starts[a + s] - offset), int(words.ends[a + e - 1] - offset), total) for s, e, total in maximal_segments(scores[a:b])]


def evidence(model: ToxicityModel, n: int, totals: list[float]) -> float:
    """Sum over significant segments of how far they exceed chance; of the best one if none does."""
    if not totals:
        return -model.shift - math.log(max(n, 1))
    over = [model.decay * t - model.shift - math.log(n) for t in totals]
    return sum(x for x in over if x > -math.log(CHANCE)) or max(over)


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Word counts over all labelled texts but a fifth; on up to ``CALIBRATION_TEXTS`` of that fifth, the calibration.

    Equal texts count once.  Rows without label are left out; a null text is
    empty.  Without labels of both classes, every text gets about the base rate.
    """
    texts = labelled.filter(F.col(label_col).isNotNull()).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic")).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5)))
    met = texts.filter("part != 0").select("text", "toxic").mapInArrow(_count_texts, "counter long, toxic long, clean long")
    met = met.groupBy("counter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow().to_pandas()
    total = met[met["counter"] == -1]
    met = met[met["counter"] >= 0]
    toxic, clean = np.zeros(COUNTERS, np.float32), np.zeros(COUNTERS, np.float32)
    toxic[met["counter"]], clean[met["counter"]] = met["toxic"], met["clean"]
    n_toxic, n_clean = float(total["toxic"].sum()), float(total["clean"].sum())
    model = ToxicityModel(toxic, clean, (n_toxic + 1) / (n_toxic + n_clean + 2))

    shared = labelled.sparkSession.sparkContext.broadcast(asdict(model))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = list(_scanned(batch.column(0), ToxicityModel(**shared.value)))
            yield pa.record_batch([pa.array([n for n, _ in seen], pa.int64()), pa.array([[t for *_, t in s] for _, s in seen], pa.list_(pa.float64())), batch.column(1)], names=["n", "totals", "toxic"])

    sample = texts.filter("part = 0").select("text", "toxic", F.xxhash64(F.lit(1), "text").alias("order"))
    rows = sample.orderBy("order").limit(CALIBRATION_TEXTS).select("text", "toxic").mapInArrow(summarise, "n long, totals array<double>, toxic int").toArrow().to_pandas()
    return _calibrated(model, rows)


def _calibrated(model: ToxicityModel, rows) -> ToxicityModel:
    quiet = rows[(rows["toxic"] == 0) & (rows["n"] > 0)]
    best = np.array([max(t, default=0.0) if len(t) else 0.0 for t in quiet["totals"]])
    if len(best) >= 10 and best.std() > 0:
        length = np.log(quiet["n"].to_numpy(float))
        # decay * best - log(n) follows the standard distribution but for its place.  Quartiles fix both, whatever the outliers.
        low, high = 1e-3, 1e3
        for _ in range(60):
            middle = math.sqrt(low * high)
            spread = np.subtract(*np.percentile(middle * best - length, [75, 25]))
            low, high = (middle, high) if spread < QUARTILE_SPREAD else (low, middle)
        model.decay = low
        model.shift = float(np.median(low * best - length) + math.log(math.log(2)))
    if rows["toxic"].nunique() < 2:
        model.slope, model.intercept = 0.0, math.log(model.base_rate / (1 - model.base_rate))
        return model
    x = np.array([evidence(model, n, list(t)) for n, t in zip(rows["n"], rows["totals"])])
    x = np.column_stack([np.clip(x, -50, 50), np.ones(len(x))])
    y, weights = rows["toxic"].to_numpy(float), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 1e-2 * np.eye(2), x.T @ (p - y) + 1e-2 * weights)
    model.slope, model.intercept = map(float, weights)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``toxicity`` column: ``score`` from 0 to 1, and ``passages`` (start, end in code points, total).

    Null and empty texts have no passage and the score of a text without
    toxic words.  A column already named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(asdict(model))
    kept = [c for c in docs.columns if c != "toxicity"]
    places, place = [docs.columns.index(c) for c in kept], docs.columns.index(text_col)
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        for batch in batches:
            scores, passages = [], []
            for text, (n, segments) in zip(batch.column(place), _scanned(batch.column(place), model)):
                x = min(50.0, max(-50.0, evidence(model, n, [t for *_, t in segments])))
                scores.append(1 / (1 + math.exp(-model.slope * x - model.intercept)))
                significant = [s for s in segments if model.decay * s[2] - model.shift - math.log(n) > -math.log(CHANCE)]
                data = text.as_py().encode() if significant else b""
                passages.append([{"start": len(data[:a].decode()), "end": len(data[:b].decode()), "total": t} for a, b, t in significant])
            toxicity = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, passage)], names=["score", "passages"])
            yield pa.record_batch([*[batch.column(k) for k in places], toxicity], names=[*kept, "toxicity"])

    toxicity = DataType.fromDDL("struct<score:double,passages:array<struct<start:bigint,end:bigint,total:double>>>")
    schema = StructType([*docs.select(kept).schema.fields, StructField("toxicity", toxicity)])
    return docs.mapInArrow(run, schema)

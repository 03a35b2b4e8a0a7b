"""Quality of documents from their bytes, by a small convolutional network.

Every position of a text is seen by learned filters.  Their responses are
max-pooled over overlapping chunks that cover the whole text, the chunks give
their largest and their mean response, and these make one probability.  A word
that repeats the one before it is spelled in symbols of its own, so filters can
tell stuttering text whatever the word is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from geotwin.llm.words import NOT_SPACE, find_words, slices, text_buffer

WIDTH, FILTERS = 5, 8
#: Chunks of two halves begin at every half, which has so many bytes.
HALF = 256
#: Bytes, bytes of repeated words, and what lies behind the end of a text.
PAD = 512
#: Symbols behind each text, so that its windows never reach the next one, and those among them where none begins.
PADDING, EDGE = WIDTH, WIDTH - 1
#: Labelled texts of each class that the network is fitted on, whole.
TRAINING_TEXTS = 2000
#: Rows of half a chunk whose responses are held at once while fitting (about 35 MB).
HALVES_AT_ONCE = 4096
STEPS, BATCH_TEXTS, RATE = 700, 64, 0.03


@dataclass
class QualityNetwork:
    """Response of each filter to each symbol at each of its places, and the weights behind the pooling."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: float


def symbols(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By slices: number of the first text, symbols of all texts with padding behind each, and their starts."""
    raw, bounds = text_buffer(texts)
    for i, j in slices(bounds):
        part, starts = raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        words = find_words(part, starts, NOT_SPACE)
        text = words.text_of()
        again = np.append(False, (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])) if len(text) else np.zeros(0, bool)
        edge = np.zeros(len(part) + 1, np.int8)
        edge[words.starts[again]] += 1
        edge[words.ends[again]] -= 1
        coded = part + np.cumsum(edge[:-1], dtype=np.int16) * 256
        padded = starts + np.arange(len(starts)) * PADDING
        out = np.full(padded[-1], PAD, np.int16)
        out[np.arange(len(part)) + np.repeat(np.arange(j - i) * PADDING, np.diff(starts))] = coded
        yield i, out, padded


def pooled_features(network: QualityNetwork, coded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Largest and mean response of each filter over the chunks of each text."""
    ended = np.append(coded, np.full(WIDTH - 1, PAD, np.int16))
    response = network.filters[0][coded]
    for k in range(1, WIDTH):
        response += network.filters[k][ended[k : k + len(coded)]]
    # No window begins in the last symbols behind a text: it would reach into the next one.
    response[(starts[1:, None] - np.arange(1, EDGE + 1)).ravel()] = -np.inf
    halves = -(-(np.diff(starts) - EDGE) // HALF)
    first = np.concatenate([[0], np.cumsum(halves)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], halves)
    top = np.maximum.reduceat(response, np.repeat(starts[:-1], halves) + place * HALF)
    # A chunk is two halves; the last half begins a chunk only where it is alone.
    last = place == np.repeat(halves, halves) - 1
    chunk = np.where(last[:, None], top, np.maximum(top, np.append(top[1:], top[-1:], axis=0)))
    keep = ~last | (np.repeat(halves, halves) == 1)
    chunk = np.maximum(chunk[keep] + network.bias, 0)
    counts = np.maximum(halves - 1, 1)
    begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
    return np.concatenate([np.maximum.reduceat(chunk, begin), np.add.reduceat(chunk, begin) / counts[:, None]], axis=1)


def _training_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The symbols of each whole text as rows of half a chunk, each with the symbols that its last window reads."""
    for batch in batches:
        for i, coded, starts in symbols(batch.column(0)):
            rows = []
            for a, b in zip(starts.tolist(), starts[1:].tolist()):
                n = -(-(b - a - EDGE) // HALF) * HALF
                text = np.full(n + WIDTH - 1, PAD, np.int16)
                text[: min(b - a, len(text))] = coded[a : min(b, a + len(text))]
                rows.append(np.lib.stride_tricks.sliding_window_view(text, HALF + WIDTH - 1)[::HALF].tobytes())
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1).slice(i, len(rows))], names=["halves", "label"])


def _strongest(filters: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in each half each filter responds most, and how much."""
    places, tops = [], []
    for begin in range(0, len(halves), HALVES_AT_ONCE):
        part = halves[begin : begin + HALVES_AT_ONCE]
        response = filters[0][part[:, :HALF]]
        for k in range(1, WIDTH):
            response += filters[k][part[:, k : k + HALF]]
        at = response.argmax(1)
        places.append(at)
        tops.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
    return np.concatenate(places), np.concatenate(tops)


def fit_network(halves: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> QualityNetwork:
    """Adam on the log loss against labels 0 and 1; ``counts`` tells how many rows of ``halves`` each text has."""
    rng = np.random.default_rng(5)
    values = [rng.normal(0, 0.1, (WIDTH, PAD + 1, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, 2 * FILTERS), np.zeros(1)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    first = np.cumsum(counts) - counts
    number = np.arange(FILTERS)
    for step in range(1, STEPS + 1):
        filters, bias, weights, intercept = values
        texts = rng.integers(0, len(counts), BATCH_TEXTS)
        n, y = counts[texts], labels[texts]
        begin = np.cumsum(n) - n
        x = halves[np.arange(n.sum()) + np.repeat(first[texts] - begin, n)]
        at, top = _strongest(filters.astype(np.float32), x)
        # A chunk begins at every half but a text's last one, unless that is alone; it responds as its stronger half.
        half = np.setdiff1d(np.arange(len(x)), (begin + n - 1)[n > 1])
        after = np.minimum(half + 1, np.repeat(begin + n - 1, np.maximum(n - 1, 1)))
        source = np.where(top[after] > top[half], after[:, None], half[:, None])
        response = top[source, number] + bias
        chunks = np.maximum(n - 1, 1)
        start, owner = np.cumsum(chunks) - chunks, np.repeat(np.arange(len(n)), chunks)
        active = np.maximum(response, 0)
        most = np.maximum.reduceat(active, start)
        features = np.concatenate([most, np.add.reduceat(active, start) / chunks[:, None]], axis=1)
        error = (1 / (1 + np.exp(-np.clip(features @ weights + intercept, -30, 30))) - y) / len(y)
        back = (error / chunks)[owner, None] * weights[FILTERS:]
        # Chunks that share a text's largest response share its slope.
        best = active == most[owner]
        back += best * (error[owner, None] * weights[:FILTERS]) / np.add.reduceat(best, start, dtype=float)[owner]
        back *= response > 0
        slope = np.zeros_like(filters)
        for k in range(WIDTH):
            np.add.at(slope[k], (x[source, at[source, number] + k], np.broadcast_to(number, source.shape)), back)
        slopes = [slope, back.sum(0), features.T @ error + 1e-4 * weights, np.array([error.sum()])]
        for v, g, (m, s) in zip(values, slopes, moments):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    filters, bias, weights, intercept = values
    return QualityNetwork(filters.astype(np.float32), bias.astype(np.float32), weights, float(intercept[0]))


def learn_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", share: float | None = None) -> QualityNetwork:
    """A network fitted on up to ``TRAINING_TEXTS`` whole texts of each class, chosen by hash.

    ``share`` is the share of good texts among all, where ``labelled`` is itself
    a sample by class.  Rows without label are left out; a null text is empty.  With one class
    alone, every text gets about that class's share.
    """
    texts = labelled.filter(F.col(label_col).isNotNull()).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    odds = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    if share is not None and 0 < share < 1:
        odds = math.log(share / (1 - share))
    if len(counts) < 2:
        return QualityNetwork(np.zeros((WIDTH, PAD + 1, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS), odds)
    chosen = [texts.filter(F.col("label") == k).orderBy(F.xxhash64("text")).limit(TRAINING_TEXTS) for k in (0, 1)]
    rows = chosen[0].unionByName(chosen[1]).mapInArrow(_training_halves, "halves binary, label int").toArrow()
    texts = [np.frombuffer(x, np.int16).reshape(-1, HALF + WIDTH - 1) for x in rows["halves"].to_pylist()]
    labels = rows["label"].to_numpy().astype(float)
    network = fit_network(np.concatenate(texts), np.array([len(x) for x in texts]), labels)
    # The classes were sampled apart from their shares.
    network.intercept += odds - math.log(labels.sum() / (len(labels) - labels.sum()))
    return network


def score_quality(docs: DataFrame, network: QualityNetwork, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with ``score_col``, the probability of good quality; a column of that name is replaced.

    Null and empty texts are scored alike, as a text without any byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(asdict(network))
    kept = [c for c in docs.columns if c != score_col]
    places, place = [docs.columns.index(c) for c in kept], docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = QualityNetwork(**shared.value)
        for batch in batches:
            features = [pooled_features(network, coded, starts) for _, coded, starts in symbols(batch.column(place))]
            x = np.concatenate(features) @ network.weights + network.intercept if features else np.zeros(0)
            yield pa.record_batch([*[batch.column(k) for k in places], pa.array(1 / (1 + np.exp(-np.clip(x, -50, 50))))], names=[*kept, score_col])

    return docs.mapInArrow(run, StructType([*docs.select(kept).schema.fields, StructField(score_col, DoubleType())]))

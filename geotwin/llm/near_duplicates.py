"""Groups of exact and near copies among documents.

Two documents are linked when the Jaccard similarity of their word shingles
reaches a threshold; a group is everything reachable over links.

1. Each text becomes its set of shingle hashes, MinHash signature and band
   keys.  Texts with the same set are one node from then on, so a group of a
   million exact copies costs no more than one text.
2. Nodes that share a band key are candidates.  A bucket isn't expanded into
   all its pairs: its members are compared with one hub, the member with most
   links so far, and a bucket whose members are all in one group is done.  The
   next round takes the next hub.  Members of buckets that are still open after
   ``hub_rounds`` rounds, such as texts around one common passage, become
   candidates when they share one of their rarest shingles: two sets at the
   threshold must, so nothing is left out.
3. Candidates are compared in batches of signature values.  After each batch a
   pair is dropped once the posterior probability that it reaches the
   threshold is below ``miss``.  Survivors are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotwin.llm.components import connected_components
from geotwin.llm.rows import content_key, join_evenly
from geotwin.llm.storage import WorkTables
from geotwin.llm.words import LOWER, NOT_SPACE, Words, find_words, mix, slices, text_buffer

SHINGLE_WORDS = 5
#: Similarity from which two documents are linked, in hundredths.
THRESHOLD = 75
#: Probability that a pair just at the threshold is no candidate, and that it is pruned.
MISS = 1e-4
#: Signature values in one band.
BAND_ROWS = 5
#: Signature values compared before each look at the posterior.
BATCH = 25
HUB_ROUNDS = 2
#: Counters that order shingles from rare to common; shingles may share one.
COUNTERS = 1 << 20


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each text its first (one more entry at the end).

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(words.first)
    place = np.arange(len(words.codes)) - np.repeat(words.first[:-1], counts)
    left = np.repeat(counts, counts) - place
    padded = np.concatenate([words.codes, np.zeros(size, np.uint64)])
    total = np.zeros(len(words.codes), np.uint64)
    for k in range(size):
        total += np.where(left > k, mix(padded[k : k + len(total)] + np.uint64(k + 1)), np.uint64(0))
    keep = (left >= size) | ((place == 0) & (left < size))
    return mix(total)[keep], np.concatenate([[0], np.cumsum(keep)])[words.first]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, by slices: number of the first text, sets."""
    raw, bounds = text_buffer(texts)
    for i, j in slices(bounds):
        words = find_words(LOWER[raw[bounds[i] : bounds[j]]], bounds[i : j + 1] - bounds[i], NOT_SPACE)
        codes, first = shingles(words, size)
        yield i, [np.unique(codes[first[k] : first[k + 1]]) for k in range(j - i)]


def band_count(threshold: float, rows: int, miss: float) -> int:
    """Bands needed so that a pair at the threshold shares none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - threshold**rows))


def least_matches(threshold: float, miss: float, size: int, batch: int) -> list[tuple[int, int]]:
    """For each number of compared values: the fewest matches with which a pair stays.

    With a uniform prior on the similarity, the posterior probability of
    reaching the threshold after m matches among n values is that of at most m
    successes in n + 1 trials at the threshold.
    """
    out = []
    steps = range(batch, size + 1, batch)
    for n in steps:
        tail, m = 0.0, -1
        while tail < miss / len(steps):
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def _profiler(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        factors = rng.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = rng.integers(0, 1 << 32, bands * rows, np.uint32)
        band = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
        for batch in batches:
            for i, sets in shingle_sets(batch.column(1), size):
                counts = np.array([len(x) for x in sets])
                full = np.flatnonzero(counts)
                low = np.full((bands * rows, len(sets)), 0, np.uint32)
                if len(full):
                    codes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
                    starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                    for k in range(bands * rows):
                        low[k, full] = np.minimum.reduceat(codes * factors[k] + offsets[k], starts)
                keys = np.broadcast_to(band, (bands, len(sets))).copy()
                for k in range(rows):
                    keys = mix(keys * np.uint64(31) + low[k::rows])
                keys = np.ascontiguousarray(keys.T).view(np.int64).ravel()
                marks = np.ascontiguousarray((low & np.uint32(0xFFFF)).astype(np.uint16).T)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(i, len(sets)),
                        batch.column(2).slice(i, len(sets)),
                        pa.array(counts, pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(keys)),
                        pa.array([x.tobytes() for x in marks], pa.binary()),
                    ],
                    names=["doc_id", "content", "n_shingles", "node", "bands", "signature"],
                )

    return run


def _pruner(steps: list[tuple[int, int]]):
    """Keeps the pairs whose posterior stays up through all batches of their signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            open_pairs = np.arange(len(batch))
            if len(batch):
                one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(len(batch), -1) for k in (2, 3))
                matches, start = np.zeros(len(batch), np.int64), 0
                for end, least in steps:
                    matches[open_pairs] += (one[open_pairs, start:end] == other[open_pairs, start:end]).sum(1)
                    open_pairs, start = open_pairs[matches[open_pairs] >= least], end
            yield batch.select([0, 1]).take(pa.array(open_pairs))

    return run


def _set_reader(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column(0), size):
                data = [x.tobytes() for x in sets if len(x)]
                yield pa.record_batch([pa.array([xxhash.xxh3_128_digest(x) for x in data], pa.binary()), pa.array(data, pa.binary())], names=["node", "codes"])

    return run


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each counter is met in one task."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for codes in batch.column(0).to_pylist():
            np.add.at(counts, (np.frombuffer(codes, np.uint64) % np.uint64(COUNTERS)).astype(np.int64), 1)
    met = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(met), pa.array(counts[met])], names=["counter", "n"])


def _rarest(counts, threshold: int):
    """The rarest shingles of each set, and how many of them serve when the other set is as large or larger.

    Of two sets at the threshold, the smaller shares 2t / (1 + t) of its
    shingles and the larger t; so one of the smaller's few rarest is among the
    larger's somewhat more rarest ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, size, few = [], [], []
            for codes in batch.column(2).to_pylist():
                codes = np.frombuffer(codes, np.uint64)
                order = np.lexsort((codes, counts.value[(codes % np.uint64(COUNTERS)).astype(np.int64)]))
                rare.append(codes[order[: len(codes) - -(-threshold * len(codes) // 100) + 1]].view(np.int64))
                size.append(len(codes))
                few.append(len(codes) - -(-2 * threshold * len(codes) // (100 + threshold)) + 1)
            columns = [batch.column(0), batch.column(1), pa.array(rare, pa.list_(pa.int64())), pa.array(size, pa.int64()), pa.array(few, pa.int64())]
            yield pa.record_batch(columns, names=["node", "label", "rare", "size", "few"])

    return run


def _confirmer(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= threshold * (len(one) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: int = THRESHOLD,
    miss: float = MISS,
    band_rows: int = BAND_ROWS,
    hub_rounds: int = HUB_ROUNDS,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``content``.

    Words are separated by white space and compared without regard to the case
    of A-Z.  ``component_id`` is the smallest id of the row's group and
    ``kept`` marks the row that carries it.  A text that is null or has no word
    has no shingles and forms a group of its own.  Rows that repeat an id are
    judged each by its own text; a null id never names a group unless all ids
    in it are null, and such rows are kept.  ``content`` is
    :func:`~geotwin.llm.rows.content_key` of the text.  Other columns are ignored.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), content_key(F.col(text_col)).alias("content"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    bands = band_count(threshold / 100, band_rows, miss)
    steps = least_matches(threshold / 100, miss, bands * band_rows, BATCH)
    pair_schema = "a binary, b binary"

    profiles = tables.store(docs.mapInArrow(_profiler(shingle_words, bands, band_rows), f"doc_id {id_type}, content long, n_shingles long, node binary, bands array<long>, signature binary"))
    nodes = tables.store(profiles.filter("node is not null").select("node", "doc_id", "bands", "signature").dropDuplicates(["node"]))

    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = tables.store(placed.join(shared.select("bucket"), "bucket"))

    def sets_of(some: DataFrame) -> DataFrame:
        """``node`` and ``codes``, the shingles in order, read again from one text of each node."""
        wanted = nodes.join(some.distinct(), "node", "left_semi").select("doc_id").distinct()
        texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").select("text")
        return tables.store(texts.mapInArrow(_set_reader(shingle_words), "node binary, codes binary").dropDuplicates(["node"]))

    def around_rare_shingles(members: DataFrame) -> DataFrame:
        """Pairs (x, y) of members in different groups that share one of their rarest shingles."""
        sets = sets_of(members.select("node"))
        counts = np.zeros(COUNTERS, np.int64)
        met = sets.select("codes").mapInArrow(_counter, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow().to_pandas()
        counts[met["counter"]] = met["n"]
        shared_counts = docs.sparkSession.sparkContext.broadcast(counts)
        rare = (
            members.select("node", "label").distinct().join(sets, "node")
            .mapInArrow(_rarest(shared_counts, threshold), "node binary, label binary, rare array<long>, size long, few long")
            .select("node", "label", "size", "few", F.posexplode("rare").alias("place", "code"))
        )
        rare = tables.store(rare)
        smaller = rare.filter("place < few").select("code", *[F.col(c).alias(f"y_{c}") for c in ("node", "label", "size", "place")])
        larger = F.struct("y_size", "y_node") < F.struct("size", "node")
        # Taken as the first shingle that both share, it leaves so many more to share at most; they must be enough.
        enough = F.least(F.col("size") - F.col("place"), F.col("y_size") - F.col("y_place")) * (100 + threshold) >= (F.col("size") + F.col("y_size")) * threshold
        return rare.join(smaller, "code").filter(F.expr("label != y_label") & larger & enough).select(F.col("node").alias("x"), F.col("y_node").alias("y"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets reach the threshold."""
        signature = nodes.select("node", "signature")
        likely = (
            pairs.join(signature.select(F.col("node").alias("a"), F.col("signature").alias("s")), "a")
            .join(signature.select(F.col("node").alias("b"), F.col("signature").alias("t")), "b")
            .select("a", "b", "s", "t")
            .mapInArrow(_pruner(steps), pair_schema)
        )
        likely = tables.store(likely)
        sets = sets_of(likely.select(F.explode(F.array("a", "b")).alias("node")))
        return tables.store(
            likely.join(sets.select(F.col("node").alias("a"), F.col("codes").alias("s")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("codes").alias("t")), "b")
            .select("a", "b", "s", "t")
            .mapInArrow(_confirmer(threshold), pair_schema)
        )

    links = labels = None
    members = members.select("bucket", "node", F.col("node").alias("label"), F.lit(0).cast("long").alias("links"))
    for round_no in range(hub_rounds + 1):
        if round_no:
            degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
            members = (
                members.select("bucket", "node")
                .join(labels, "node", "left")
                .join(degree, "node", "left")
                .select("bucket", "node", F.coalesce("label", "node").alias("label"), F.coalesce("links", F.lit(0)).alias("links"))
            )
            members = tables.store(members)
        hubs = (
            members.groupBy("bucket")
            .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min(F.struct(-F.col("links"), "node", "label")).alias("hub"))
            .filter("low != high")
            .select("bucket", F.col("hub.node").alias("hub"), F.col("hub.label").alias("hub_label"))
        )
        open_members = members.join(hubs, "bucket")
        if round_no < hub_rounds:
            pairs = open_members.filter("label != hub_label").select(F.col("node").alias("x"), F.col("hub").alias("y"))
            members = open_members.filter("node != hub").select("bucket", "node")
        else:
            pairs = around_rare_shingles(open_members)
        pairs = tables.store(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if pairs.isEmpty():
            break
        found = linked(pairs)
        links = found if links is None else tables.store(links.unionByName(found))
        labels = connected_components(links, tables)

    # Equal texts share a node and near copies a label, both maybe very many of them.
    groups = profiles.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n"))
    if labels is not None:
        groups = tables.store(groups.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
        smallest = tables.store(groups.groupBy("label").agg(F.min("smallest").alias("smallest"), F.count("*").alias("n")))
        groups = join_evenly(groups.select("node", "label", F.col("n").alias("n_rows")), smallest, "label", groups.count())
        groups = groups.select("node", "smallest", F.col("n_rows").alias("n"))
    rows = profiles.select("doc_id", "content", "n_shingles", "node")
    grouped = join_evenly(rows, tables.store(groups), "node", rows.count()).select("doc_id", "content", "n_shingles", "smallest")
    alone = rows.filter("node is null").select("doc_id", "content", "n_shingles", F.lit(None).cast(id_type).alias("smallest"))
    return grouped.unionByName(alone).select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("smallest", "doc_id"), F.lit(True)).alias("kept"),
        "content",
    )

"""The prefix trie of all conversations: who shares which beginning, and what that saves.

Distinct conversations are sorted by their turns and cut into shards, each a
range of prefixes.  A shard packs its trie into a double array, BASE and CHECK,
over dense turn ids, and follows every conversation through it to sum up its
nodes.  Only beginnings at the edge of a range occur in several shards; their
sums are added up by the beginning's hash.  A node counts once although many
conversations pass it, because only the first of them in sorted order owns it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotwin.llm.storage import WorkTables

#: Turns of distinct conversations that one trie is built for; a longer conversation has one of its own.
SHARD_TURNS = 250_000
#: Ids of equal conversations are joined in blocks of so many consecutive numbers.
ID_BLOCK = 10_000
#: Free places of the double array that are tried for a node with several children, before its end is used.
TRIED_PLACES = 256

WORD = r"[^\x20\x09-\x0D]+"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, key string, parent_key string"
SEQUENCE = "part int, path array<long>, words array<int>, n long, first long, ends string"
SEQUENCE_ARROW = pa.schema({"part": pa.int32(), "path": pa.list_(pa.int64()), "words": pa.list_(pa.int32()), "n": pa.int64(), "first": pa.int64(), "ends": pa.string()})


class DoubleArrayTrie:
    """A trie over rows of dense ids: the child of node ``s`` by id ``c`` is ``base[s] + c``, if ``check`` there is ``s``."""

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, -1, np.int64)
        self.used = np.zeros(size + 1, bool)
        self.used[0] = True  # the root
        self.lowest, self.end = 1, 1

    def _reach(self, size: int) -> None:
        if size > len(self.used):
            more = max(size, 2 * len(self.used)) - len(self.used)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))
            self.used = np.append(self.used, np.zeros(more, bool))

    def _take(self, places: np.ndarray) -> None:
        self.used[places] = True
        self.end = max(self.end, int(places.max()) + 1)

    def _place_single(self, count: int) -> np.ndarray:
        """Free places for nodes that are their parent's only child; any will do."""
        free = self.lowest + np.flatnonzero(~self.used[self.lowest : min(self.end, self.lowest + 4 * count + TRIED_PLACES)])[:count]
        self._reach(self.end + count)
        places = np.append(free, np.arange(self.end, self.end + count - len(free)))
        self._take(places)
        self.lowest = int(places[-1]) + 1 if len(free) < count else int(free[-1]) + 1
        return places

    def _place_several(self, ids: np.ndarray) -> np.ndarray:
        """Free places as far apart as the ids of a node's children."""
        apart = ids - ids[0]
        self._reach(self.end + TRIED_PLACES + int(apart[-1]) + 1)
        free = self.lowest + np.flatnonzero(~self.used[self.lowest : self.lowest + TRIED_PLACES])
        fits = np.flatnonzero(~self.used[free[:, None] + apart].any(axis=1)) if len(ids) <= TRIED_PLACES else []
        places = (free[fits[0]] if len(fits) else self.end) + apart
        self._take(places)
        return places

    def insert(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Add all rows of an empty trie, level by level; for each id the node that it leads to."""
        nodes, state = np.zeros(len(ids), np.int64), np.zeros(len(starts), np.int64)
        rows, depth = np.flatnonzero(lengths > 0), 0
        while len(rows):
            at = starts[rows] + depth
            order = np.lexsort((ids[at], state[rows]))
            parent, child = state[rows][order], ids[at][order]
            new = np.append(True, (parent[1:] != parent[:-1]) | (child[1:] != child[:-1]))
            parent, child = parent[new], child[new]
            first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
            counts = np.diff(np.append(first, len(parent)))
            for i, n in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
                places = self._place_several(child[i : i + n])
                self.base[parent[i]] = places[0] - child[i]
            single = first[counts == 1]
            if len(single):
                self.base[parent[single]] = self._place_single(len(single)) - child[single]
            self.check[self.base[parent] + child] = parent
            state[rows] = self.base[state[rows]] + ids[at]
            nodes[at] = state[rows]
            depth += 1
            rows = rows[lengths[rows] > depth]
        return nodes

    def walk(self, ids: list[int]) -> list[int]:
        """The nodes that a row of ids leads to, as far as the trie has them."""
        found, state = [], 0
        for c in ids:
            place = int(self.base[state]) + c
            if c < 0 or not 0 <= place < len(self.check) or self.check[place] != state:
                break
            state = place
            found.append(state)
        return found


def _prefix_keys(path: np.ndarray) -> list[str]:
    """A 128-bit hash of every beginning of a row of turns, from none to all of them."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.hexdigest()]
    for turn in path.astype("<i8"):
        running.update(turn.tobytes())
        keys.append(running.hexdigest())
    return keys


def shard_nodes(rows: pa.RecordBatch, before: np.ndarray | None, after: np.ndarray | None) -> pa.RecordBatch:
    """Nodes of sorted distinct conversations, whose neighbours in sorted order are ``before`` and ``after``.

    Nodes that a neighbour also has carry a ``key``, and their sums cover this
    shard only.  A node whose parent has a key names it in ``parent_key``.
    """
    paths, words = rows.column("path"), rows.column("words").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    turns, lengths = paths.flatten().to_numpy(), paths.value_lengths().to_numpy().astype(np.int64)
    count, first_id = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("n", "first"))
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(turns)) - starts[owner] + 1

    # Turn ids count up level by level, so that the children of a node mostly have ids side by side.
    by_level = np.lexsort((owner, depth))
    known, seen, number = np.unique(turns[by_level], return_index=True, return_inverse=True)
    dense = np.empty(len(known), np.int64)
    dense[np.argsort(seen)] = np.arange(len(known))
    ids = np.empty(len(turns), np.int64)
    ids[by_level] = dense[number]

    trie = DoubleArrayTrie(len(turns) + 1)
    nodes = trie.insert(ids, starts, lengths)

    def met(path: np.ndarray | None) -> list[int]:
        if path is None or not len(known):
            return []
        place = np.minimum(np.searchsorted(known, path), len(known) - 1)
        return trie.walk(np.where(known[place] == path, dense[place], -1).tolist())

    passed, coming = met(before), met(after)
    owned = np.zeros(len(turns), bool)
    owned[np.unique(nodes, return_index=True)[1]] = True
    owned &= ~np.isin(nodes, passed)

    parent = np.where(depth > 1, np.append(0, nodes[:-1])[: len(nodes)], 0)
    size = trie.end
    last = np.zeros(len(lengths), np.int64)
    last[lengths > 0] = nodes[(starts + lengths - 1)[lengths > 0]]
    children = np.zeros(size, np.int64)
    np.add.at(children, parent[owned], 1)
    has_child = np.zeros(size, bool)
    has_child[parent] = True
    if after is not None and len(after) > lengths[-1] and len(coming) >= lengths[-1]:
        has_child[last[-1]] = True  # the next conversation goes on from the last one
    leaf = (~has_child[last]).astype(np.int64)

    # What a conversation adds to a node: the words of all its turns from there on, but those of owned nodes once less.
    spared = np.append(0, np.cumsum((count[owner] - owned) * words))
    rest = spared[(starts + lengths)[owner]] - spared[np.arange(len(turns))]
    sums = {name: np.zeros(size, np.int64) for name in ("n_convs", "n_leaves", "saved_tokens")}
    smallest = np.full(size, np.iinfo(np.int64).max)
    for name, values in (("n_convs", count), ("n_leaves", leaf)):
        np.add.at(sums[name], nodes, values[owner])
        sums[name][0] = values.sum()
    np.add.at(sums["saved_tokens"], nodes, rest)
    sums["saved_tokens"][0] = spared[-1]
    np.minimum.at(smallest, nodes, first_id[owner])
    smallest[0] = first_id.min()

    depth_of, parent_of = np.zeros(size, np.int64), np.zeros(size, np.int64)
    depth_of[nodes], parent_of[nodes] = depth, parent
    ends = np.full(size, None, object)
    ends[last] = rows.column("ends").to_numpy(zero_copy_only=False)

    # Only the first and the last conversation can share nodes with the neighbours; everybody shares the root.
    keys = np.full(size, None, object)
    for i, shared in ((0, passed), (len(lengths) - 1, coming)):
        on_path = _prefix_keys(turns[starts[i] : starts[i] + lengths[i]])
        keys[[0, *shared]] = on_path[: len(shared) + 1]
    all_nodes = np.flatnonzero(trie.used[:size])
    above = parent_of[all_nodes]
    parent_keys = np.where(all_nodes > 0, keys[above], None)
    known_parent = (all_nodes > 0) & np.equal(parent_keys, None)
    columns = [
        pa.array(smallest[all_nodes]),
        pa.array(depth_of[all_nodes]),
        pa.array(smallest[above], mask=~known_parent),
        pa.array(sums["n_convs"][all_nodes]),
        pa.array(children[all_nodes]),
        pa.array(sums["n_leaves"][all_nodes]),
        pa.array(sums["saved_tokens"][all_nodes]),
        *[pa.array(x, pa.string()) for x in (ends[all_nodes], keys[all_nodes], parent_keys)],
    ]
    return pa.record_batch(columns, names=[field.split()[0] for field in NODE.split(", ")])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of equal conversations, in order, as one row: how many they are, the smallest id and the hash of all ids."""
    part, current = TaskContext.get().partitionId(), None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current and current["path"] == row["path"]:
                current["n"] += row["n"]
                current["ends"].update(f",{row['ids']}".encode())
                continue
            done.append(current)
            current = {**row, "part": part, "ends": hashlib.sha256(row["ids"].encode())}
        yield _sequences(done)
    yield _sequences([current])


def _sequences(rows: list[dict | None]) -> pa.RecordBatch:
    rows = [{**r, "ends": r["ends"].hexdigest()} for r in rows if r]
    return pa.RecordBatch.from_pylist(rows, SEQUENCE_ARROW)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in pieces of one part and about ``SHARD_TURNS`` turns."""
    held, turns = [], 0
    for batch in batches:
        part = batch.column("part").to_numpy()
        size = np.cumsum(batch.column("path").value_lengths().to_numpy()) // SHARD_TURNS
        cuts = [0, *(np.flatnonzero((part[1:] != part[:-1]) | (size[1:] != size[:-1])) + 1).tolist(), len(part)]
        for piece in (batch.slice(i, j - i) for i, j in pairwise(cuts) if j > i):
            if held and (turns >= SHARD_TURNS or held[0].column("part")[0] != piece.column("part")[0]):
                yield pa.concat_batches(held)
                held, turns = [], 0
            held.append(piece)
            turns += len(piece.column("path").flatten())
    if held:
        yield pa.concat_batches(held)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every piece, which is told what stands before and after it."""

    def path(piece: pa.RecordBatch, row: int, column: str = "path") -> np.ndarray | None:
        value = piece.column(column)[row]
        return value.values.to_numpy() if value.is_valid else None

    last = None
    for piece, following in pairwise(chain(_pieces(batches), [None])):
        goes_on = following is not None and following.column("part")[0] == piece.column("part")[0]
        before = path(piece, 0, "before") if last is None else last
        yield shard_nodes(piece, before, path(following, 0) if goes_on else path(piece, 0, "after"))
        last = path(piece, len(piece) - 1) if goes_on else None


def prefix_trie(talks: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``talks`` has one row for each conversation, with whole numbers as ids and
    an array of turns (``role``, ``text``; null is empty).  For a beginning of
    ``depth`` turns, its members are the conversations that start with it:
    ``conv_id`` is the smallest and ``n_convs`` their number.  ``n_children``
    beginnings are one turn longer, ``n_leaves`` of those below it (itself
    included) have none, and ``saved_tokens`` words needn't be processed again
    if every beginning below it is processed once.  ``ends_sha256`` is the hash
    of the ids of members without further turns, ascending and joined by
    commas.  ``parent_conv_id`` is the parent's ``conv_id``, null for the root.

    Null turns are none, conversations without id are left out, and other
    columns are ignored.  An empty table has no beginnings.  Turns are told
    apart by a 64-bit hash, among those that follow the same beginning.
    """
    tables = WorkTables(talks.sparkSession, "conversation-trie")
    turns = F.coalesce(talks[turns_col], F.array().cast(talks.schema[turns_col].dataType))

    def text(turn, field):
        return F.coalesce(turn[field], F.lit(""))

    members = talks.where(talks[id_col].isNotNull()).select(
        talks[id_col].cast("long").alias("id"),
        F.transform(turns, lambda t: F.xxhash64(text(t, "role"), text(t, "text"))).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t, "text"), F.lit(WORD))).alias("words"),
    )
    # Equal conversations may be very many, so their ids are joined block by block before they meet.
    blocks = members.groupBy("path", "words", F.floor(F.col("id") / ID_BLOCK).alias("block")).agg(
        F.count("*").alias("n"), F.min("id").alias("first"), F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")
    )
    by_prefix = tables.store(blocks).repartitionByRange("path").sortWithinPartitions("path", "block")
    distinct = tables.store(by_prefix.select("path", "words", "n", "first", "ids").mapInArrow(_join_blocks, SEQUENCE))

    # One row for each part: its neighbours' last and first conversation.
    parts = Window.orderBy("part")
    edges = distinct.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.select("part", F.lag("high").over(parts).alias("before"), F.lead("low").over(parts).alias("after"))
    nodes = tables.store(distinct.join(edges, "part").repartition("part").sortWithinPartitions("part", "path").mapInArrow(_shards, NODE))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")
    )
    shared = tables.store(shared)
    every = nodes.where("key is null").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return every.join(above, "parent_key", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

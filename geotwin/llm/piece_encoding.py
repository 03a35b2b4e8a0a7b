"""SentencePiece encoding and decoding with a public BPE model.

Pieces never reach across the start of a word, so a text is a row of units,
each made of spaces and the word behind them, and equal units encode alike.
The distinct units of a batch are laid end to end and indexed by a suffix
array.  A binary search for every piece of the vocabulary gives its range of
suffixes, hence all its places; sorted by position, these are the edges that
merges may take.  Each unit is then relaxed: its best edge between neighbours
is taken until none is left.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from geotwin.llm.words import slices, text_buffer

SPACE = "\u2581"
#: Characters of distinct units indexed at once.
INDEX_CHARACTERS = 1 << 18
#: Bytes of units that a Python worker remembers, and what one takes besides its characters.
REMEMBERED_BYTES, UNIT_BYTES = 32 << 20, 250
NO_MERGE = np.iinfo(np.int32).max


def read_vocabulary(model_file: str) -> dict:
    """Pieces, merge order and byte pieces of a SentencePiece BPE model, as plain values that tasks can share."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    # Pieces of equal score share a rank; of those, the leftmost merge comes first.
    scores = np.array([model.get_score(i) for i in normal])
    rank = np.unique(-scores, return_inverse=True)[1]
    tied = np.bincount(rank) > 1
    byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    decoded = [b""] * len(ids)
    for i in normal:
        decoded[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
    for byte, i in byte_ids.items():
        decoded[i] = bytes([byte])
    pieces = [model.id_to_piece(i) for i in normal]
    lengths = np.array([len(p) for p in pieces], np.int64)
    letters = np.zeros((len(pieces), lengths.max()), np.uint32)
    letters[np.arange(lengths.max()) < lengths[:, None]] = _code_points("".join(pieces))
    return {"letters": letters, "lengths": lengths, "ids": np.array(normal, np.int32), "rank": rank.astype(np.int32), "tied": tied, "bytes": byte_ids, "decoded": decoded}


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _packed(codes: np.ndarray, places: int, bits: int, size: int) -> list[np.ndarray]:
    """The ``places`` values from each position on, as few 64-bit keys that order like them."""
    in_key = 64 // bits
    keys = []
    for k in range(0, places, in_key):
        key = np.zeros(size, np.uint64)
        for i in range(k, k + in_key):
            key = (key << np.uint64(bits)) | codes[i]
        keys.append(key)
    return keys


def _suffix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The suffixes ordered by all keys; only those with equal first keys are compared by the others."""
    order = np.argsort(keys[0])
    first = keys[0][order]
    same = first[1:] == first[:-1]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    some = order[tied]
    order[tied] = some[np.lexsort([k[some] for k in keys[::-1]])]
    return order


def piece_edges(text: np.ndarray, vocabulary: dict) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of every piece at every place of ``text`` (code points)."""
    letters, lengths = vocabulary["letters"], vocabulary["lengths"]
    longest = letters.shape[1]
    met = np.zeros(max(text.max(), letters.max()) + 1, bool)
    met[text] = True
    number = np.cumsum(met).astype(np.uint64)  # from 1, in code point order
    bits = int(number[-1] + 1).bit_length()
    reach = -(-longest // (64 // bits)) * (64 // bits)

    padded = np.concatenate([number[text], np.zeros(reach, np.uint64)])
    keys = _packed([padded[i : i + len(text)] for i in range(reach)], longest, bits, len(text))
    suffixes = _suffix_order(keys)  # as far as a piece can reach
    width = f"S{8 * len(keys)}"

    def as_bytes(keys: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(keys).astype(">u8").view(width).ravel()

    ordered = as_bytes([k[suffixes] for k in keys])
    wanted = np.flatnonzero((met[letters] | (letters == 0)).all(1))
    inside = np.arange(reach) < lengths[wanted, None]
    coded = np.zeros((len(wanted), reach), np.uint64)
    coded[:, :longest] = number[letters[wanted]]
    ends = [as_bytes(_packed(np.where(inside, coded, np.uint64(rest)).T, longest, bits, len(wanted))) for rest in (0, (1 << bits) - 1)]
    first, last = np.searchsorted(ordered, ends[0], "left"), np.searchsorted(ordered, ends[1], "right")
    counts = last - first
    places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return suffixes[places], np.repeat(wanted, counts)


def encode_units(units: list[str], vocabulary: dict) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all units end to end, and how many each has; characters outside the vocabulary become their bytes."""
    text = _code_points("".join(units).replace(" ", SPACE))
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    unit_end = np.cumsum(sizes)
    start, piece = piece_edges(text, vocabulary)
    length, longest = vocabulary["lengths"][piece], vocabulary["letters"].shape[1]
    inside = start + length <= np.repeat(unit_end, sizes)[start]
    # Edges by position: at each place, the piece of each length.
    at = np.full((len(text) + 1, longest + 1), -1, np.int32)
    at[start[inside], length[inside]] = piece[inside]

    # Symbols are the characters where a piece starts; merging drops the start of the right one.
    symbols, owner = np.arange(len(text)), np.repeat(np.arange(len(units)), sizes)
    heads = unit_end - sizes
    rank, changed = np.full(len(text), NO_MERGE, np.int32), symbols
    done = []
    while len(symbols):
        # Where a symbol ends that is joined with the next one of its unit; only merges next to it change that.
        follows = owner[np.minimum(changed + 1, len(owner) - 1)] == owner[changed]
        follows &= changed + 1 < len(owner)
        changed = changed[follows]
        beyond = np.minimum(changed + 2, len(symbols) - 1)
        beyond = np.where((owner[beyond] == owner[changed]) & (beyond == changed + 2), symbols[beyond], unit_end[owner[changed]])
        joined = beyond - symbols[changed]
        edge = np.where(joined <= longest, at[symbols[changed], np.minimum(joined, longest)], -1)
        rank[changed] = np.where(edge >= 0, vocabulary["rank"][edge], NO_MERGE)
        best = np.minimum.reduceat(rank, heads)
        held = np.diff(heads, append=len(symbols))
        mergeable = best < NO_MERGE
        open_units = np.repeat(mergeable, held)
        done.append(symbols[~open_units])
        take = np.flatnonzero(open_units & (rank == np.repeat(best, held)))
        if not len(take):
            break
        # Equal merges don't change each other unless they overlap: in such a run every other one is taken.
        run = np.append(True, np.diff(take) != 1)
        place = np.arange(len(take)) - np.maximum.accumulate(np.where(run, np.arange(len(take)), 0))
        leading = np.append(True, owner[take[1:]] != owner[take[:-1]])
        take = take[np.where(vocabulary["tied"][rank[take]], leading, place % 2 == 0)]
        keep = open_units
        keep[take + 1] = False
        moved = np.cumsum(keep) - 1
        merged = moved[take]
        before = merged[merged > 0] - 1
        symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
        rank[merged] = NO_MERGE
        before = before[owner[before] == owner[before + 1]]
        changed = np.concatenate([merged, before])
        heads = np.flatnonzero(np.diff(owner, prepend=-1))

    starts = np.zeros(len(text), bool)
    for symbols in done:
        starts[symbols] = True
    begins = np.flatnonzero(starts)
    ends = np.append(begins[1:], len(text))
    pieces = at[begins, ends - begins]
    unknown = np.flatnonzero(pieces < 0)
    spelled = [[vocabulary["bytes"][b] for b in chr(c).encode("utf-8", "replace")] for c in text[begins[unknown]].tolist()]
    widths = np.ones(len(pieces), np.int64)
    widths[unknown] = [len(x) for x in spelled]
    ids = np.repeat(vocabulary["ids"][pieces], widths)
    after = np.cumsum(widths)
    for k, x in zip(after[unknown].tolist(), spelled):
        ids[k - len(x) : k] = x
    bounds = np.concatenate([[0], after])[np.searchsorted(begins, np.concatenate([[0], unit_end]))]
    return ids, np.diff(bounds)


def _units_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The units of all texts end to end, and each text's first one (one more entry at the end).

    A unit is some spaces and the word behind them.  Every text starts with one
    more space, and U+2581 counts as a space.
    """
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), empty), SPACE, " ")
    raw, bounds = text_buffer(pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty)))
    starts = raw == 32
    starts[1:] &= raw[:-1] != 32
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(starts)
    units = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw))
    return units.dictionary_encode(), np.searchsorted(starts, bounds)


def _bytes_of(units: Collection[str]) -> int:
    return sum(map(len, units)) * 2 + len(units) * UNIT_BYTES


class _Encoder:
    """Encodes texts and remembers the units it has met."""

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary
        self.number: dict[str, int] = {}
        self.size = 0
        self.ids, self.counts, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _keep(self, units: np.ndarray) -> None:
        """Remembers only these units, given by ascending number."""
        begin = np.cumsum(self.counts) - self.counts
        counts = self.counts[units]
        after = np.cumsum(counts)
        self.ids = self.ids[np.repeat(begin[units] - after + counts, counts) + np.arange(counts.sum())]
        self.counts, self.uses = counts, self.uses[units] // 2
        kept = np.zeros(len(self.number), bool)
        kept[units] = True
        self.number = {unit: i for i, unit in enumerate(compress(self.number, kept.tolist()))}
        self.size = _bytes_of(self.number)

    def _make_room(self) -> None:
        """Forgets most units: those met again stay, the most frequent ones first, in half the room at most."""
        order = np.argsort(-self.uses, kind="stable")
        order = order[self.uses[order] > 1]
        sizes = np.fromiter(map(len, self.number), np.int64, len(self.number))[order] * 2 + UNIT_BYTES
        self._keep(np.sort(order[np.cumsum(sizes) <= REMEMBERED_BYTES // 2]))

    def _learn(self, new: list[str]) -> None:
        self.number.update(zip(new, count(len(self.number))))
        part = np.cumsum(np.fromiter(map(len, new), np.int64, len(new))) // INDEX_CHARACTERS
        bounds = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(new)]
        found = [encode_units(new[i:j], self.vocabulary) for i, j in zip(bounds, bounds[1:])]
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in found]])
        self.counts = np.concatenate([self.counts, *[counts for _, counts in found]])
        self.uses = np.concatenate([self.uses, np.zeros(len(self.counts) - len(self.uses), np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and where each text starts (one more entry at the end)."""
        found, first = _units_of(texts)
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [u for u in distinct if u not in self.number]
        if self.number and self.size + _bytes_of(new) > REMEMBERED_BYTES:
            self._make_room()
            new = [u for u in distinct if u not in self.number]
            if self.size + _bytes_of(new) > REMEMBERED_BYTES:
                self._keep(np.zeros(0, np.int64))
                new = distinct
        self.size += _bytes_of(new)
        self._learn(new)
        units = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        self.uses += np.bincount(units, minlength=len(self.uses))
        counts = self.counts[units]
        after = np.cumsum(counts)
        begin = np.cumsum(self.counts) - self.counts
        ids = self.ids[np.repeat(begin[units] - after + counts, counts) + np.arange(counts.sum())]
        return ids, np.concatenate([[0], after])[first]


def _decode(ids: pa.ListArray, pieces: list[bytes]) -> pa.Array:
    texts = [b"".join(map(pieces.__getitem__, x.values.to_numpy().tolist()))[1:].decode("utf-8", "replace") if x.is_valid else "" for x in ids]
    return pa.array(texts, pa.string())


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids_col``, the piece ids of each whole text; a column of that name is replaced.

    The ids equal those of the SentencePiece library for the same model.  Null
    and empty texts have no ids.  With ``decoded_col``, the ids are decoded
    again as :func:`decode_pieces` does, by the same Python worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    added = [StructField(ids_col, ArrayType(IntegerType())), *([StructField(decoded_col, StringType())] if decoded_col else [])]
    kept = [c for c in docs.columns if c not in (ids_col, decoded_col)]
    places, place = [docs.columns.index(c) for c in kept], docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps the shared value, and with it the units it has met, from task to task.
        encoder = shared.value.setdefault("encoder", None) or _Encoder(shared.value)
        shared.value["encoder"] = encoder
        for batch in batches:
            _, bounds = text_buffer(batch.column(place))
            for i, j in slices(bounds):
                part = batch.slice(i, j - i)
                ids, starts = encoder.encode(part.column(place))
                encoded = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
                decoded = [_decode(encoded, shared.value["decoded"])] if decoded_col else []
                yield pa.record_batch([*[part.column(k) for k in places], encoded, *decoded], names=[*kept, *[f.name for f in added]])

    return docs.mapInArrow(run, StructType([*docs.select(kept).schema.fields, *added]))


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col``, the text that the ids stand for; a column of that name is replaced.

    The text is the encoded one, except that U+2581 comes back as a space.
    Null ids and no ids give an empty text; ids outside the vocabulary raise
    an error; bytes that are no UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_file)["decoded"])
    kept = [c for c in encoded.columns if c != text_col]
    places, place = [encoded.columns.index(c) for c in kept], encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*[batch.column(k) for k in places], _decode(batch.column(place), shared.value)], names=[*kept, text_col])

    return encoded.mapInArrow(run, StructType([*encoded.select(kept).schema.fields, StructField(text_col, StringType())]))

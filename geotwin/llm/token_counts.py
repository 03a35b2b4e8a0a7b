"""Token counts of the sections of documents.

A whole document is encoded once, as a model would see it.  The tokens' places
in the text are then joined with those of the sections, so counts of sections
add up to the document's count; encoding each section alone would cut tokens
that reach across a boundary.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

#: How the public byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern knows it, in runs too long for its engine to look back over.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: A section is a line with its line end.
SECTION_BREAK = r"\n"


def read_ranks(file: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: bytes of each token and its rank."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """Encodes whole texts with the vocabulary of :func:`read_ranks`."""

    def __init__(self, ranks: dict[bytes, int]):
        self.by_words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.in_one = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.  A long run of white space is one piece, but for its last character where a word follows."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.by_words.encode_ordinary(text[at : run.start()]) + self.in_one.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.by_words.encode_ordinary(text[at:])


def section_tokens(ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into another.

    ``ends`` are the ends of the tokens and ``bounds`` the starts of the
    sections and the text's end, all in bytes from 0.
    """
    starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
    first = np.searchsorted(bounds[1:], starts, "right")
    last = np.searchsorted(bounds[1:], ends - 1, "right")
    owner = first if rule == "first" else last
    size = len(bounds) - 1
    return np.bincount(owner, minlength=size), np.bincount(owner[first != last], minlength=size)


def count_section_tokens(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", section_break: str = SECTION_BREAK, rule: str = "first"
) -> DataFrame:
    """One row for each section: ``doc_id``, ``section`` (from 0), ``start`` and ``end`` in code points, ``n_tokens``, ``n_crossing``.

    A section ends behind each match of ``section_break``.  A token that reaches
    across a boundary counts for the section of its first byte, or with
    ``rule="last"`` of its last; ``n_crossing`` says how many did.  A null or
    empty text has one section without tokens.  Rows that repeat an id give
    their sections again.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule is 'first' or 'last', not {rule!r}")
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    docs = docs.select(id_col, text_col)
    names = ["section", "start", "end", "n_tokens", "n_crossing"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        tokenizer = Tokenizer(ranks)
        widths = np.zeros(max(ranks.values()) + 1, np.int64)
        widths[list(ranks.values())] = list(map(len, ranks))
        boundary = re.compile(section_break)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                rows: list[list[np.ndarray]] = []
                for text in part.column(1):
                    text = text.as_py() or ""
                    places = [0, *(m.end() for m in boundary.finditer(text) if m.end() < len(text)), len(text)]
                    # A text of ASCII alone has as many bytes as code points.
                    sizes = [len(text[a:b].encode()) for a, b in zip(places, places[1:])] if not text.isascii() else np.diff(places)
                    ends = np.cumsum(widths[tokenizer.encode(text)]) if text else np.zeros(0, np.int64)
                    counts, crossing = section_tokens(ends, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), rule)
                    rows.append([np.arange(len(sizes)), np.array(places[:-1]), np.array(places[1:]), counts, crossing])
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(part)), [len(r[0]) for r in rows])))
                yield pa.record_batch([ids, *[pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)]], names=["doc_id", *names])

    return docs.mapInArrow(run, StructType([StructField("doc_id", docs.schema[0].dataType), *[StructField(n, LongType()) for n in names]]))

"""Benchmark passages in training documents: found word by word, and removed.

The benchmark becomes a set of word windows, keyed by hash.  Documents are
split into words once, every window of them is looked up in that set, and a
hit counts only when the words themselves are equal.  All of it is Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotwin.llm.rows import attach, content_key
from geotwin.llm.storage import WorkTables

#: Words in a window of the benchmark; a shorter item is one window.
WINDOW_WORDS = 10
#: Up to so many windows (about 150 bytes each) the set is sent to every executor; a larger one is joined by shuffle.
BROADCAST_WINDOWS = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of digits, letters and any characters beyond ASCII; the rest parts them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows: ``size``, ``words`` and ``items``, the ids of the items that hold them (as strings)."""
    words = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("all_words")).filter("size(all_words) > 0")
    starts = words.select("item", "all_words", F.explode(F.expr(f"sequence(1, greatest(size(all_words) - {window - 1}, 1))")).alias("start"))
    return (
        starts.select("item", F.slice("all_words", F.col("start"), window).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .select(F.size("words").alias("size"), "words", "items")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """One row for each contaminated (``doc_id``, ``content``): merged word ``spans``, ``n_hit`` words and ``items``.

    ``content`` is :func:`~geotwin.llm.rows.content_key` of the text.  Spans
    are word numbers from 0, end exclusive.  An item of fewer than ``window``
    words, but not none, is one window.  Null and empty texts hold nothing and
    are found nowhere; an item without id is found but not listed.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col, window)
    windows = WorkTables(docs.sparkSession, "benchmark-windows").store(windows)
    # At most one size for each number of words up to the window's.
    counts = {r["size"]: r["n"] for r in windows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    sizes = sorted(counts) or [window]

    def key(words: str, start: str, size: int) -> Column:
        return F.xxhash64(F.lit(size), *[F.expr(f"get({words}, {start} + {k})") for k in range(size)])

    by_size = [F.when(F.col("size") == n, key("words", "0", n)) for n in sizes]
    windows = windows.select(F.coalesce(*by_size).alias("window_key"), F.col("words").alias("window_words"), "items")
    if sum(counts.values()) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    starts = (
        docs.select(F.col(id_col).alias("doc_id"), content_key(F.col(text_col)).alias("content"), words_of(F.col(text_col)).alias("words"))
        # A filter on the size would split each text a second time.
        .select("doc_id", "content", "words", F.explode(F.expr(f"if(size(words) >= {sizes[0]}, sequence(0, size(words) - {sizes[0]}), array())")).alias("start"))
    )
    if len(sizes) == 1:
        starts = starts.withColumn("size", F.lit(sizes[0]))
    else:
        starts = starts.withColumn("size", F.explode(F.array(*map(F.lit, sizes)))).filter("start + size <= size(words)")
    keys = [key("words", "start", n) for n in sizes]
    chosen = keys[0] if len(sizes) == 1 else F.coalesce(*[F.when(F.col("size") == n, k) for n, k in zip(sizes, keys)])
    hits = starts.select("doc_id", "content", "start", "size", chosen.alias("key"), F.slice("words", F.col("start") + 1, F.col("size")).alias("found"))
    # Written as two comparisons, equality of the words is checked on hits only and isn't part of the join's key.
    same_words = (hits["found"] <= windows["window_words"]) & (hits["found"] >= windows["window_words"])
    hits = hits.join(windows, (hits["key"] == windows["window_key"]) & same_words)

    merged = F.aggregate(
        F.sort_array(F.col("found")),
        F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= x["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.get(done, F.size(done) - 1)["start"].alias("start"), F.greatest(F.get(done, F.size(done) - 1)["end"], x["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return (
        hits.groupBy("doc_id", "content")
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("found"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("doc_id", "content", merged.alias("spans"), "items")
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]))
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``items``, word ``spans`` and ``contaminated``."""
    found = find_contamination(docs, benchmark, id_col, text_col, **options)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        content_key(F.col(text_col)).alias("content"),
        F.size(words_of(F.col(text_col))).cast("long").alias("n_words"),
    )
    return attach(rows, found).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and what follows each of them up to the next word."""
    words, gaps = F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.split(text, WORD)
    kept = F.transform(words, lambda w, i: F.when(F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"])), "").otherwise(F.concat(w, F.get(gaps, i + 1))))
    return F.concat(F.get(gaps, F.lit(0)), F.array_join(kept, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated documents, or with ``remove="spans"`` without the passages only.

    All columns stay as they are, also when they are named like columns used
    here; rows with null or empty texts are kept.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    found = find_contamination(docs, benchmark, id_col, text_col, **options).select(
        F.col("doc_id").alias("__found_id"), F.col("content").alias("__content"), F.col("spans").alias("__spans")
    )
    same = docs[id_col].eqNullSafe(found["__found_id"]) & (content_key(docs[text_col]) == found["__content"])
    if remove == "documents":
        return docs.join(found, same, "left_anti")
    joined = docs.join(found, same, "left")
    cut = F.when(F.col("__spans").isNull(), docs[text_col]).otherwise(without_spans(docs[text_col], F.col("__spans")))
    return joined.select(*[cut.alias(c) if c == text_col else docs[c] for c in docs.columns])

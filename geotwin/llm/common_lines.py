"""Lines that stand in many documents, found over the whole corpus and removed.

Every line becomes a hash.  Batches of documents add their counts to an index
of sorted runs: a batch is merge-joined with the runs to leave out the lines
that are already known to be common, and what remains is added as a run of its
own.  Two runs of one level are merged into one of the next, so the number of
runs grows with the logarithm of the number of batches.
All of it is Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.llm.decontamination import LOWER, UPPER
from geotwin.llm.rows import content_key
from geotwin.llm.storage import WorkTables

#: Characters that don't count at either end of a line.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Documents that make a line common.
MIN_DOCS = 10
#: Parts that a corpus is added in.
BATCHES = 4
#: At most so many of the most frequent lines are sent to every executor (8 bytes each), so that none of them makes a hot key.
HOT_LINES = 100_000


def line_keys(text: Column, min_chars: int = 1) -> Column:
    """The hash of each line, trimmed and with A-Z lower-cased; NULL for lines of fewer than ``min_chars`` characters.

    A null text is one empty line.  Two different lines share a 64-bit hash
    about once in 1.8e19 pairs.
    """
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "\n")
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(bare, lambda line: F.when(F.length(line) >= min_chars, F.xxhash64(line)))


class LineIndex:
    """In how many documents each line was found, as levelled runs sorted by the line's hash.

    Runs are tables of the shared work folder, bucketed alike, so joining a
    batch with them moves the batch only.
    """

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS):
        self.tables = WorkTables(spark, "line-index")
        self.min_docs = min_docs
        #: The run of each level, smallest first; None where a level has none.
        self.levels: list[DataFrame | None] = []

    def add(self, keys: DataFrame) -> None:
        """Count a batch: a column ``keys`` of :func:`line_keys`, one row for each document."""
        found = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null").groupBy("key").agg(F.count("*").alias("n_docs"))
        for run in filter(None, self.levels):
            common = run.where(F.col("n_docs") >= self.min_docs).select("key")
            found = found.join(common.hint("merge"), "key", "left_anti")
        run, level = self.tables.store_sorted(found, "key"), 0
        while level < len(self.levels) and self.levels[level] is not None:
            run = self.tables.store_sorted(_merged(self.levels[level], run), "key")
            self.levels[level] = None
            level += 1
        self.levels[level : level + 1] = [run]

    def common(self) -> DataFrame:
        """Lines of at least ``min_docs`` documents: ``key`` and ``n_docs``, which stops growing once a line is common."""
        return reduce(_merged, filter(None, self.levels)).where(F.col("n_docs") >= self.min_docs)


def _merged(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two runs as one; both are sorted by ``key`` already, so neither is shuffled."""
    both = a.join(b.withColumnRenamed("n_docs", "more").hint("merge"), "key", "full_outer")
    return both.select("key", (F.coalesce("n_docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_docs"))


def _places_of(lines: DataFrame, common: DataFrame) -> DataFrame:
    """Where common lines stand: one row for each (``doc_id``, ``content``) that has any, with their line numbers."""
    n_lines = lines.agg(F.sum(F.size("keys"))).first()[0] or 0
    # Each hot line was counted in that share of all lines, so there are at most HOT_LINES of them.
    hot = F.broadcast(common.where(F.col("n_docs") * HOT_LINES >= n_lines).select("key"))
    rare = common.where(F.col("n_docs") * HOT_LINES < n_lines).select("key")
    places = lines.select("doc_id", "content", F.posexplode("keys").alias("place", "key")).where("key is not null")
    found = places.join(hot, "key").unionByName(places.join(hot, "key", "left_anti").join(rare, "key"))
    return found.groupBy("doc_id", "content").agg(F.collect_set("place").alias("places"))


def remove_common_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES
) -> DataFrame:
    """``docs`` without the lines that stand in at least ``min_docs`` documents, and with ``n_lines`` and ``n_dropped``.

    Lines are compared trimmed and with A-Z lower-cased, and count once for
    each row of ``docs``, repeated rows and ids included.  Lines of fewer than
    ``min_chars`` characters stay, and so do the order and the white space of
    all that is kept.  ``n_lines`` counts the lines before dropping; a null text
    stays null and counts as one empty line.  Columns named ``n_lines`` or
    ``n_dropped`` are replaced, all others stay as they are.  An empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    text = docs[text_col]
    lines = docs.select(docs[id_col].alias("doc_id"), content_key(text).alias("content"), line_keys(text, min_chars).alias("keys"))
    lines = WorkTables(spark, "line-keys").store(lines.withColumn("batch", F.pmod(F.xxhash64("doc_id", "content"), F.lit(batches)).cast("int")), by="batch")
    index = LineIndex(spark, min_docs)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch))
    found = _places_of(lines, index.tables.store(index.common())).select(
        F.col("doc_id").alias("__found_id"), F.col("content").alias("__content"), F.col("places").alias("__places")
    )

    def without_places(rows: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(rows) - 1), F.coalesce("__places", F.expr("cast(array() as array<int>)")))
        joined = F.when(F.col("__places").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda i: F.get(rows, i)), "\n"))
        return F.struct(joined.alias("text"), F.size(rows).cast("long").alias("n_lines"), (F.size(rows) - F.size(kept)).cast("long").alias("n_dropped"))

    # Inside transform the lines of a text are split once, whatever the number of places that read them.
    cut = F.get(F.transform(F.array(F.split(F.coalesce(text, F.lit("")), "\n")), without_places), F.lit(0))
    joined = docs.join(found, docs[id_col].eqNullSafe(found["__found_id"]) & (content_key(text) == found["__content"]), "left")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    shaped = joined.select(*[docs[c] for c in columns if c != text_col], cut.alias("__cut"))
    return shaped.select(*[F.col("__cut.text").alias(c) if c == text_col else F.col(c) for c in columns], "__cut.n_lines", "__cut.n_dropped")

"""Credentials in documents, and whether they belong to one owner.

Patterns find candidates.  How many owners and repositories hold the same value
then tells a credential that someone left in a text from an example that many
have copied.  A random-looking value is an example only where it is widely
copied, by different texts: copies of one text say nothing new.  Values are compared by SHA-256, so no table holds them in clear.
All of it is Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geotwin.llm.rows import attach, content_key

#: (kind, pattern, group of the value, fewest characters of the value), in the order that spans at one place have.
#: The last kind has no telling context: it counts only with owners as few as those of a live credential.
#: Two patterns begin with a check that every match passes and most places of a text don't, which makes the search faster:
#: how the words begin, and that no letter or digit stands before a run.
KINDS = [
    ("assign", r"""(?=[PpSsTtAa][AaEeOoPp])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("opaque", r"(?<!\w)[\w+/-]{24,}", 0, 24),
]
BASE_KINDS = ("assign", "access", "hex")
#: A value that doesn't look random is a copied example when more owners than this hold it.
LIVE_OWNERS = 2
#: Any value is one when different texts of more owners, or of more repositories, hold it.
COPIED_OWNERS, COPIED_REPOSITORIES = 10, 100
#: A live value has at least so many different characters; placeholders such as xxxxxxxx have fewer.
LIVE_CHARACTERS = 6
MASK = "[secret]"


def _looks_random(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


def _mixes_digits(value: Column) -> Column:
    """Whether letters and digits take turns at least three times, as in keys but hardly in words."""
    return value.rlike("[A-Za-z][0-9]+[A-Za-z]+[0-9]|[0-9][A-Za-z]+[0-9]+[A-Za-z]")


def _uses(found: DataFrame, owners: str, repositories: str) -> DataFrame:
    """For each value, how many owners and repositories hold it."""
    return (
        found.groupBy("value_sha256", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value_sha256", "owner").agg(F.count("repository").alias("n"))
        .groupBy("value_sha256").agg(F.count("owner").alias(owners), F.sum("n").alias(repositories))
    )


def secret_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """One row for each match: kind, code point range of the match, and the value's hash, variety and whether it looks random."""
    text = F.col("text")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        content_key(F.col(text_col)).alias("content"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    # Most texts have no match and need no further search.  A text with a hex match has an opaque one too.
    rows = rows.filter(reduce(or_, [text.rlike(pattern) for kind, pattern, *_ in KINDS if kind != "hex"]))
    # Pieces between matches and the matches themselves alternate, so their lengths add up to places in the text.
    matches = [
        F.when(
            text.rlike(pattern),
            F.arrays_zip(
                F.transform(F.split(text, pattern), F.length).alias("gap"),
                F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("width"),
                F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
            ),
        )
        for _, pattern, group, _ in KINDS
    ]
    # The array stays without a name: for a named one, Spark adds a filter on its size, which would search every text again.
    found = rows.select("doc_id", "content", "owner", "repository", F.posexplode(F.array(*matches)).alias("kind_no", "matches")).filter("matches is not null")
    found = found.select("doc_id", "content", "owner", "repository", "kind_no", F.posexplode("matches").alias("place", "match"))
    # Rows equal in id and text give the same matches again; one of each is enough to place them.
    before = Window.partitionBy("doc_id", "content", "owner", "repository", "kind_no", "place")
    run = Window.partitionBy("doc_id", "content", "owner", "repository", "kind_no").orderBy("place")
    placed = (
        found.select("*", "match.*").drop("match")
        .withColumn("copy", F.row_number().over(before.orderBy("gap")))
        .filter("copy = 1")
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("width", F.lit(0))).over(run))
        .filter("width is not null")
    )
    least = F.element_at(F.array(*[F.lit(n) for *_, n in KINDS]), F.col("kind_no") + 1)
    keep = (F.length("value") >= least) & ((F.col("kind_no") < len(BASE_KINDS)) | _looks_random(F.col("value")))
    return placed.filter(keep).select(
        "doc_id", "content", "owner", "repository", "kind_no",
        (F.col("end") - F.col("width")).alias("start"), "end",
        F.sha2("value", 256).alias("value_sha256"),
        F.size(F.array_distinct(F.split("value", ""))).alias("variety"),
        ((F.col("kind_no") > 0) | _mixes_digits(F.col("value")) | _looks_random(F.col("value"))).alias("random"),
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    live_owners: int = LIVE_OWNERS,
) -> DataFrame:
    """One row for each (``doc_id``, ``content``) with findings; ``secrets`` lists them by place.

    Each has ``start`` and ``end`` in code points, ``kind``, ``value_sha256``,
    ``n_owners``, ``n_repositories`` and ``live``.  ``content`` is
    :func:`~geotwin.llm.rows.content_key` of the text.  A null owner or
    repository counts as none.  Null and empty texts hold nothing.
    """
    found = secret_candidates(docs, id_col, text_col, owner_col, repository_col)
    # Equal texts count as one, of one owner.
    texts = found.groupBy("value_sha256", "content").agg(F.min("owner").alias("owner"), F.min("repository").alias("repository"))
    use = _uses(found, "n_owners", "n_repositories").join(_uses(texts, "text_owners", "text_repositories"), "value_sha256")
    copied = (F.col("text_owners") > COPIED_OWNERS) | (F.col("text_repositories") > COPIED_REPOSITORIES)
    few = F.col("random") | (F.col("n_owners") <= live_owners)
    found = found.join(use, "value_sha256").withColumn("live", few & ~copied & (F.col("variety") >= LIVE_CHARACTERS))
    found = found.filter(F.col("live") | (F.col("kind_no") < len(BASE_KINDS)))
    kind = F.element_at(F.array(*[F.lit(k) for k, *_ in KINDS]), F.col("kind_no") + 1)
    entry = F.struct("start", "kind_no", "end", kind.alias("kind"), "value_sha256", "n_owners", "n_repositories", "live")
    return found.groupBy("doc_id", "content").agg(F.sort_array(F.collect_set(entry)).alias("secrets"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """For every row of ``docs``: ``doc_id`` and ``secrets``, empty where nothing is found."""
    found = find_secrets(docs, id_col, text_col, **options)
    rows = docs.select(F.col(id_col).alias("doc_id"), content_key(F.col(text_col)).alias("content"))
    nothing = F.array().cast(found.schema["secrets"].dataType)
    return attach(rows, found).select("doc_id", F.coalesce("secrets", nothing).alias("secrets"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = MASK, **options) -> DataFrame:
    """``docs`` with every live match replaced by ``mask``; copied examples and all other columns stay."""
    found = find_secrets(docs, id_col, text_col, **options).select(
        F.col("doc_id").alias("__found_id"), F.col("content").alias("__content"), F.filter("secrets", lambda x: x["live"]).alias("__live")
    ).filter("size(__live) > 0")
    same = docs[id_col].eqNullSafe(found["__found_id"]) & (content_key(docs[text_col]) == found["__content"])
    joined, text = docs.join(found, same, "left"), docs[text_col]
    begun = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("upto"))

    def replace(so_far: Column, x: Column) -> Column:
        gap = F.substring(text, (so_far["upto"] + 1).cast("int"), (x["start"] - so_far["upto"]).cast("int"))
        # A match that overlaps the one before extends its mask.
        done = F.when(x["start"] >= so_far["upto"], F.concat(so_far["done"], gap, F.lit(mask))).otherwise(so_far["done"])
        return F.struct(done.alias("done"), F.greatest(so_far["upto"], x["end"]).alias("upto"))

    masked = F.aggregate("__live", begun, replace, lambda x: F.concat(x["done"], F.substring(text, (x["upto"] + 1).cast("int"), F.length(text))))
    text_now = F.when(F.col("__live").isNull(), text).otherwise(masked)
    return joined.select(*[text_now.alias(c) if c == text_col else docs[c] for c in docs.columns])

"""From raw documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame.  All but
the last return the columns of ``documents``.  Run them with :func:`run`, which
writes the result of each stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotwin.llm.decontamination import decontaminate
from geotwin.llm.jobs import labelled_for_training, tokenizer_file
from geotwin.llm.near_duplicates import near_duplicate_groups
from geotwin.llm.piece_encoding import encode_pieces
from geotwin.llm.rows import content_key
from geotwin.llm.secret_scan import mask_secrets
from geotwin.llm.storage import WorkTables
from geotwin.llm.toxic_passages import learn_toxicity, score_toxicity
from geotwin.session import read_table

#: Score from which a document is toxic.
TOXIC = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    model = learn_toxicity(labelled_for_training(spark, source_dir, "toxic"))
    return score_toxicity(docs, model).filter(F.col("toxicity.score") < TOXIC).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of copies, the one with the smallest id."""
    groups = near_duplicate_groups(docs)
    dropped = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"), F.col("content").alias("dropped_content"))
    same = (docs["doc_id"] == dropped["dropped_id"]) & (content_key(docs["text"]) == dropped["dropped_content"])
    return docs.join(dropped, same, "left_anti")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate(docs, read_table(spark, source_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with live credentials masked and ``n_chars`` brought up to date."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """SentencePiece ids of each document, ready for training."""
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", mask_live_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result of the last one is returned."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, source_dir))
    return docs

"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns where each document's tokens stand.  `run` writes every
stage's result to the shared checkpoint folder, so a lost executor costs one stage at most.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import language_id, minhash, mixing, packing, repeats
from fundscope.llm.groups import marked
from fundscope.llm.jobs import shared_folder


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all columns but text in `_rest`, where their names meet no others."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_rest"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are written in."""
    found = language_id.identify(_bundled(docs), docs, with_text=True)
    return found.filter(~F.col("rejected")).select("_rest.*", "text").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and of rows that repeat id and text one."""
    copies = minhash.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1")
    return (marked(kept, again, "doc_id").dropDuplicates(["doc_id", "text"])
            .unionByName(marked(kept, again, "doc_id", among=False)))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document holds; documents of which nothing is left go."""
    found = repeats.remove_repeats(_bundled(docs)).filter("n_removed = 0 OR n_removed < n_words")
    return found.select("_rest.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights, repeating or leaving out parts of documents."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result and reading it back."""
    home = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{home}/{i}")
        docs = spark.read.parquet(f"{home}/{i}")
    return docs

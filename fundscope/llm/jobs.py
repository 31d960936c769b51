"""Corpus jobs: each reads the tables of one folder and returns its whole result."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.lineage import cut_lineage, ensure_checkpoint_dir
from fundscope.llm import language_id as lang
from fundscope.llm import fill_middle, html_text, minhash, mixing, packing, quality, repeats, top_k, vectors, warc
from fundscope.llm import toxicity as tox


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, for tables written between the steps of a job."""
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir()


def _fold(parts: int):
    """A lasting split of the documents: the remainder of the id's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents")
    held_out = _fold(4) == 2
    found = lang.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out))
    return found.select("doc_id", "held_out", "lang_pred", "score", "entropy", "rejected")


def toxicity(spark: SparkSession, folder: str, max_labelled: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside a held-out third.

    The classifier is fitted to at most `max_labelled` labelled documents, chosen by a hash of their ids.
    """
    docs = _read(spark, folder, "documents")
    held_out = _fold(3) == 1
    labels = (_read(spark, folder, "labels").filter(F.col("toxic").isNotNull() & ~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    found = tox.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), labelled)
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether fixed rules fail it and whether it is no outlier."""
    found = quality.quality_verdicts(_read(spark, folder, "documents")).drop("lang", "source")
    return found.select(*(c for c in found.columns if c != "distance"), "distance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    pieces = mixing.mixed_pieces(_read(spark, folder, "documents"))
    return (pieces.groupBy("row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def packed_sequences(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_read(spark, folder, "documents"), ranks_file, with_ids=False)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return vectors.near_duplicate_vectors(_read(spark, folder, "embeddings"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return minhash.near_duplicates(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document holds."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, with_text=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_read(spark, folder, "pages"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to compressed WARC archives and list the records read back from them."""
    home = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.find_revisits(_read(spark, folder, "pages"))).write.parquet(home)
    found = warc.read_archives(spark.read.parquet(home), with_payload=False)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "error")


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents: their form, and hashes of each output and of the text restored from it."""
    made = fill_middle.restore_texts(fill_middle.rearrange_middle(_read(spark, folder, "documents")))
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       digest("output").alias("output_sha256"), digest("text").alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five highest inner products of each embedding whose id is a multiple of `every`, over all others."""
    return top_k.most_similar(_read(spark, folder, "embeddings"), F.col("vec_id") % every == 0)

"""The corpus operators applied to the tables of a data folder, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsight.llm import archive, bpe, language, lines, mixing, pieces, quality, resampling, simhash, urls, vectors
from hubsight.session import drop_at_exit, new_work_path

#: Hosts and paths whose verdict is settled.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition() -> str:
    """JSON text of the word-level BPE tokenizer in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    path = new_work_path(spark, "archive")
    archive.write_archive(_table(spark, data_dir, "pages"), path)
    drop_at_exit(spark, path)
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that stand elsewhere already."""
    return lines.deduplicate_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("text", "source")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the url of every page."""
    return urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document, and whether it is drawn."""
    drawn = resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return drawn.withColumnRenamed("id", "doc_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of the tokens of every document, encoded and decoded again by name and to text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_definition(), read_back=True)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("named", 256).alias("decoded_sha256"), F.sha2("decoded", 256).alias("text_sha256"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of the SentencePiece ids of every document, and of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = pieces.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), model, read_back=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.quality_rules(_table(spark, data_dir, "documents"), carry=["doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    vocabulary = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    models = language.learn(docs.filter(~held_out), vocabulary)
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")

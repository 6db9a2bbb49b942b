"""Corpus jobs over a folder of tables; each returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.centroids import cluster_vectors
from ticklake.llm.infilling import fill_in_middle, restored
from ticklake.llm.languages import identify_languages, learn_languages
from ticklake.llm.lines import drop_repeated_lines
from ticklake.llm.mixing import mix_sources
from ticklake.llm.near_documents import near_duplicates
from ticklake.llm.near_vectors import near_vectors
from ticklake.llm.passages import drop_shared_passages
from ticklake.llm.personal_data import KINDS, find_personal_data, sampled_field
from ticklake.llm.pieces import encode_pieces
from ticklake.llm.quality import judge_documents
from ticklake.llm.sharding import shard_documents
from ticklake.llm.storage import new_path
from ticklake.llm.token_files import read_token_files, write_token_files

SHARDS = 24
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 equal shards, chosen by doc_id and the number of shards alone."""
    return shard_documents(read_documents(spark, data_dir), [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"])
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "pieces")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return judge_documents(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id has a crc32 of 2 modulo 4 are held out for measuring accuracy.
    """
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs, ~held_out)
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as files of token ids and list the documents read back from them."""
    path = new_path(spark, "token-files")
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    write_token_files(read_documents(spark, data_dir), tokenizer, END_ID, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return encode_pieces(read_documents(spark, data_dir), piece_model(tokenizer_dir))


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model of a folder of tokenizers, by default that of TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stands for the group."""
    return near_duplicates(read_documents(spark, data_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that equal or nearly equal an earlier one."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select("doc_id", "text", "lines_removed")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier ones have."""
    return drop_shared_passages(read_documents(spark, data_dir)).drop("kept")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored again as a check."""
    digest = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return restored(fill_in_middle(read_documents(spark, data_dir))).select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digest)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the nearest of 40 centroids after five rounds."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the full forms by kind, and all spans as text."""
    docs = read_documents(spark, data_dir)
    found = find_personal_data(docs, sampled_field(docs))
    full = F.filter("spans", lambda s: s["pattern"])
    counts = [F.expr(f"size(filter(spans, s -> s.pattern and s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *counts, F.sha2(written(full).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

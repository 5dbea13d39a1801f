"""The corpus jobs bound to stored tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import byte_bpe, language_id, mixing, pii, quality, sharding, simhash, token_files, toxicity, url_filter, vector_dedup
from postflow.llm.training import held_out
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir

SHARDS = 24
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = language_id.fit(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.identify(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.confidence").alias("score"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, in hexadecimal, and the smallest document in reach over near fingerprints."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mix reads, how often and in what place."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    return mixing.mix(documents, tokens=F.col("size"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near vectors, its group, and whether it stands for the group."""
    return vector_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in shards of nearly equal bytes."""
    placed = sharding.shard(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host and path, the rule that decides its URL, and the verdict."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge(pages, url_filter.fit(pages), URL_RULES)


def vocabulary() -> list[bytes]:
    """The tokens of the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    tokens = vocabulary()
    ids = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encoder(tokens)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(tokens)("ids"), 256).alias("decoded_sha256"),
    )


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in packed files of all documents, and a digest of the ids read back."""
    folder = new_run_dir(spark, "token_files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as definition:
        token_files.write(read_table(spark, tables_dir, "documents"), folder, definition.read(), END_ID)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read(spark, folder, as_bytes=True).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the exact finds in each document, their digest, and all spans as text."""
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", pii.find(pii.fit(documents))("text").alias("spans"))
    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return toxicity.fit(read_table(spark, tables_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic, and the decision."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, tables_dir).score(documents)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return quality.judge(read_table(spark, tables_dir, "documents"))

"""The corpus pipeline: from raw documents to token ids, in stages that are written in turn.

Each stage takes ``(spark, docs, tables_dir)``; all but the last return the columns of
``docs``.  Documents that are scored as toxic are left out, of each group of near
duplicates the one with the smallest id stays, personal data is replaced by its kind,
sources are mixed to more even weights (so a document of a small source can occur
twice), and the texts are encoded.  ``run`` writes each stage's result as Parquet under
the session's shared work folder and reads it again for the next.  The stages set the
session to send few texts at once to Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import byte_bpe, mixing, pii, queries, simhash, toxicity
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir


#: Texts that Python workers get at once.  Spark's default of 10,000 suits short rows; whole texts
#: fill hundreds of megabytes that way, in the executor as well as in its workers.
TEXTS_AT_ONCE = 500


def _send_few_texts(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose probability of being toxic is below the threshold."""
    _send_few_texts(spark)
    scored = queries.toxicity_model(spark, tables_dir).score(docs.select(F.struct("*").alias("row")), text="row.text")
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, a null id last.

    Ids can be null or repeated, so rows are told apart by a number that is written with them.
    """
    _send_few_texts(spark)
    folder = new_run_dir(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicates(rows.select("row_number", "doc.text"), key="row_number").select("row_number", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    first = rows.select("row_number", "doc.doc_id").join(groups, "row_number").groupBy("component_id").agg(F.min_by("row_number", order).alias("row_number"))
    return rows.join(first, "row_number", "left_semi").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and ``n_chars`` brought up to date."""
    _send_few_texts(spark)
    clean = docs.withColumn("text", pii.redact(pii.fit(docs))("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix reads them."""
    return mixing.mix(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's id, source and token ids."""
    _send_few_texts(spark)
    return docs.select("doc_id", "source", byte_bpe.encoder(queries.vocabulary())("text").alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

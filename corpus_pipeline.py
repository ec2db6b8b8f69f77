"""Prepare a corpus for training: five stages from raw documents to token ids.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables, and returns a DataFrame.  ``run`` chains them over
the whole table, writing each stage's result to the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import byte_bpe, identifiers, language, mixing, near_copies
from flightlens.llm.queries import rank_file
from flightlens.session import checkpoint_dir


def with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, counts the characters of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def small_batches(spark: SparkSession) -> None:
    """Hand few whole texts at a time to Python workers, as a text can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that no language's centroids are near, texts without letters included; fill in missing languages.

    A text far from all centroids stays when the nearest ones confirm its recorded language.
    """
    small_batches(spark)
    found = language.identify(docs, language.fit(docs), out="_language")
    confirmed = F.col("lang").eqNullSafe(F.col("_language.lang")) & (F.col("_language.score") > 0)
    found = found.where(~F.col("_language.rejected") | confirmed)
    return found.withColumn("lang", F.coalesce("lang", "_language.lang")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; rows with a null id stay."""
    extra = near_copies.group_near_copies(docs).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind, disguised ones too."""
    return with_lengths(identifiers.mask_identifiers(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights.

    Null and empty texts have no words, so the mix never takes them.
    """
    return with_lengths(mixing.mix(docs)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the text again.

    Null and empty texts have no ids.
    """
    small_batches(spark)
    vocabulary = byte_bpe.read_ranks(spark, rank_file())
    encoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), whole.alias("exact"), "ids")


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

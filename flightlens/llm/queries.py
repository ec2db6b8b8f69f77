"""The corpus operators applied to whole tables.

Each function takes the session and the folder of the tables ``documents``,
``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    byte_bpe,
    captures,
    identifiers,
    language,
    licenses,
    mixing,
    near_copies,
    near_vectors,
    neighbours,
    quality,
    token_pairs,
    toxicity,
    vector_codes,
)
from flightlens.session import checkpoint_dir

#: Pages carry no time of capture; page n counts as captured n seconds after this one.
FIRST_CAPTURE = "2024-01-01 00:00:00"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of the ids, by checksum, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list the captures read back, in URL and time order."""
    pages = table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"),
        "url",
        F.col("html").alias("payload"),
        F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE)) + F.col("page_id")).alias("at"),
    )
    index = captures.index_captures(pages, f"{checkpoint_dir(spark)}/captures-{uuid.uuid4()}")
    return index.select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "range",
        "position",
        "url_key",
        "captured_at",
        F.col("run").alias("archive"),
        "offset",
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from the rows that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language.fit(docs.where(~held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    vocabulary = byte_bpe.read_ranks(spark, rank_file())
    encoded = byte_bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    both = byte_bpe.decode(encoded.select("doc_id", "ids"), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, table(spark, data_dir, "labels").where(~held_out()))
    return quality.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources by weights 5, 2 and 1 takes of every document, and for which shards."""
    return mixing.plan_mix(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents with its coverage and span, one row a notice."""
    found = licenses.find_notices(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.group_near_copies(table(spark, data_dir, "documents"))


def vector_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the component of every vector among those of its label."""
    return near_vectors.link_near_vectors(table(spark, data_dir, "embeddings"))


def personal_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in every document: counts and a digest of the plain ones, and all spans."""
    found = identifiers.find_identifiers(table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    found = found.withColumn("plain", F.filter("identifiers", lambda s: ~s["disguised"]))
    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(plain, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in identifiers.KINDS),
        F.sha2(F.expr(listed.format("plain")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("identifiers")).alias("spans"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level BPE and a sentencepiece BPE cut every document, side by side."""
    folder = os.environ["TOKENIZER_DIR"]
    pair = token_pairs.read_tokenizers(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return token_pairs.align_tokens(table(spark, data_dir, "documents"), pair)


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every vector, its error, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.withColumn("codebooks_sha256", F.lit(digest))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

"""Jobs that run each operator on a full table from an input folder, with production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tunegrove.llm import bpe, packing
from tunegrove.llm.exact_duplicates import fold_case, mark_exact_duplicates
from tunegrove.llm.language import identify_languages, train_language_model
from tunegrove.llm.likelihood import score_documents, train_masked_model
from tunegrove.llm.line_duplicates import remove_repeated_lines
from tunegrove.llm.near_duplicates import SimilaritySettings, mark_near_duplicates
from tunegrove.llm.repeats import mark_repeats
from tunegrove.llm.sharding import assign_shards, build_shard_manifest, write_shards
from tunegrove.llm.top_k import quantize, top_inner_products
from tunegrove.operators.joins import lookup
from tunegrove.session import repartition_if_small
from tunegrove.sources.scratch import scratch_path

SHARD_BYTES = 16 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table (``doc_id, text, lang, source, n_chars``) from an input folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def get_reference_sql(job_name: str) -> str:
    """Return a job's equivalent DuckDB SQL. Only tests run it, to verify the job's output."""
    return (files("tunegrove.llm") / "sql" / f"{job_name}.sql").read_text("utf-8")


def document_shards(
    spark: SparkSession,
    folder: str,
    *,
    max_bytes: int = SHARD_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    assigned = assign_shards(read_documents(spark, folder), max_bytes)
    written = write_shards(assigned, output or scratch_path(spark))
    doc_shards = written.select("doc_id", "n_bytes", "shard_id")
    return lookup(doc_shards, build_shard_manifest(written), "shard_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remainder."""
    return mark_repeats(repartition_if_small(read_documents(spark, folder))).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five integer inner products for each vector whose id is divisible by 50."""
    vectors = quantize(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def is_held_out() -> Column:
    """Return a predicate for the language models' 20% test split; null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out split."""
    documents = read_documents(spark, folder)
    model = train_language_model(documents.where(~is_held_out()))
    return identify_languages(repartition_if_small(documents), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_digests(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    documents = repartition_if_small(read_documents(spark, folder))
    return bpe.encode_and_decode(documents, bpe.load_vocabulary(tokenizer)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with lines within edit distance 2 of an earlier line removed."""
    cleaned = remove_repeated_lines(repartition_if_small(read_documents(spark, folder)))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    documents = repartition_if_small(read_documents(spark, folder))
    marked = mark_near_duplicates(documents, SimilaritySettings(width=3, threshold=0.9))
    return marked.select("doc_id", "n_shingles", "component_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the document to keep in each group."""
    digest = sha2(fold_case(col("text")), 256)
    marked = mark_exact_duplicates(
        read_documents(spark, folder).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's masked pseudo-likelihood using a model trained on the whole corpus."""
    documents = repartition_if_small(read_documents(spark, folder))
    return score_documents(documents, train_masked_model(documents))


def packed_pieces(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    documents = repartition_if_small(read_documents(spark, folder))
    pieces = packing.tokenize_into_pieces(documents, bpe.load_vocabulary(tokenizer))
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids")
    )

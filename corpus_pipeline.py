"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory.
All stages except the last return documents with the same columns as their input.

The first stage drops texts that are null, empty or contain no letters. Duplicate rows count as
exact duplicates, so the second stage keeps one of them. Rows with null or duplicate ids are
processed normally, and null ids rank last in tie-breaks. Texts are never truncated. Other columns
pass through unchanged regardless of name or null values, except that ``n_chars`` is recomputed
from the text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tunegrove.llm.bpe import load_vocabulary
from tunegrove.llm.exact_duplicates import drop_exact_duplicates
from tunegrove.llm.language import drop_rejected, train_language_model
from tunegrove.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from tunegrove.llm.packing import tokenize_into_pieces, pack
from tunegrove.llm.queries import read_documents
from tunegrove.llm.repeats import remove_repeats
from tunegrove.llm.steps import workspace
from tunegrove.session import repartition_if_small
from tunegrove.sources.scratch import IterationStateStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it rejects."""
    return drop_rejected(repartition_if_small(docs), train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        repartition_if_small(docs), SimilaritySettings(width=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and drop documents left empty."""
    deduped_df = remove_repeats(repartition_if_small(docs)).where(col("text") != "")
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a sequence and an offset."""
    packed_df = pack(
        tokenize_into_pieces(repartition_if_small(docs), load_vocabulary())
    )
    return packed_df.withColumn("ids_crc32", crc32("packed_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    The stage's intermediate data and the previous checkpoint are then deleted.
    """
    docs = read_documents(spark, sf_dir)
    state_store = IterationStateStore(spark)
    for _, stage in STAGES:
        with workspace(spark):
            docs = state_store.store(stage(spark, docs, sf_dir))
    return docs

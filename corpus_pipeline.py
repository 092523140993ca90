"""Convert raw documents to token ids: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage except the last is a filter that returns the remaining rows unchanged, with all their columns. Empty input
produces empty output. Each stage's result is materialized in shared storage and read back by the next stage, so
losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from clickrank.llm import byte_pairs
from clickrank.llm.columns import encode_utf8
from clickrank.llm.decontamination import ContaminationLimits, decontaminate
from clickrank.llm.exact_dedup import KeepPolicy, drop_exact_duplicates
from clickrank.llm.language_id import drop_unidentified, train_language_models
from clickrank.llm.queries import BYTE_VOCABULARY, read_benchmark
from clickrank.llm.simhash import SimHashConfig, drop_near_duplicates
from clickrank.llm.tokenizing import vocabulary_path
from clickrank.storage.workspace import materialize, new_scratch_path, scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on labelled documents and drop texts that match no model, are null or have no letters."""
    return drop_unidentified(docs, train_language_models(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, KeepPolicy.LARGEST_ID)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that overlaps the benchmark, since the text around a benchmark item may leak its answer."""
    return decontaminate(
        docs, read_benchmark(spark, sf_dir), ContaminationLimits(max_coverage=0.0)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    tokenizer = byte_pairs.BytePairTokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    return docs.select(
        "doc_id", "text", byte_pairs.round_trip(col("text"), tokenizer).alias("trip")
    ).select(
        "doc_id",
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("long").alias("n_tokens"),
        (col("trip.decoded") == encode_utf8()).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_test_items),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    output_path = new_scratch_path(spark, final_stage_name)
    with scratch_space(spark, "corpus"):
        for name, stage in filter_stages:
            path = new_scratch_path(spark, name)
            with scratch_space(spark, name):
                docs = materialize(stage(spark, docs, sf_dir), path)
        return materialize(final_stage(spark, docs, sf_dir), output_path)

"""Predefined queries that apply each corpus operator to the ``documents`` table in a data folder.

Large outputs are reduced to digests so that two runs or installations can be compared row by row. The ``*_SQL``
constants are the equivalent DuckDB queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
)

from clickrank.llm import byte_pairs
from clickrank.llm.columns import encode_utf8
from clickrank.llm.decontamination import find_contamination
from clickrank.llm.exact_dedup import KeepPolicy, find_exact_duplicates
from clickrank.llm.license_scan import find_licenses
from clickrank.llm.line_dedup import dedup_lines
from clickrank.llm.resharding import ShardedTable, row_size
from clickrank.llm.secret_scan import PATTERN_KINDS, find_secrets
from clickrank.llm.simhash import find_near_duplicates
from clickrank.llm.token_files import read_token_files, write_token_files
from clickrank.llm.tokenizing import LowerCaseWordTokenizer, vocabulary_path
from clickrank.sources.tables import Table
from clickrank.storage.workspace import new_scratch_path

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_benchmark(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the benchmark items. Their ids may be of any type."""
    return spark.read.parquet(f"{data_folder}/benchmark.parquet")


def byte_pair_round_trips(
    spark: SparkSession, data_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and decoded bytes."""
    tokenizer = byte_pairs.BytePairTokenizer.from_file(
        vocabulary_path(BYTE_VOCABULARY, tokenizer_folder)
    )
    round_trip = byte_pairs.round_trip(col("text"), tokenizer)
    return (
        DOCUMENTS.read(spark, data_folder)
        .select("doc_id", round_trip.alias("trip"))
        .select(
            "doc_id",
            _array_size("trip.ids").alias("n_tokens"),
            _sha256_joined(col("trip.ids").cast("array<string>"), " ").alias(
                "ids_sha256"
            ),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's contaminated word count, matching benchmark items and whether enough text would remain."""
    return find_contamination(
        DOCUMENTS.read(spark, data_folder), read_benchmark(spark, data_folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256_joined(col("item_ids"), ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "kept",
    )


def secret_spans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find credentials in each document. ``source`` is the repository; its owner is the part before the first slash."""
    source = col("source")
    scan_results = find_secrets(
        DOCUMENTS.read(spark, data_folder), source, substring_index(source, "/", 1)
    )

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    return scan_results.select(
        "doc_id",
        *(
            _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _sha256_joined(format_spans(filter_secrets("kind", *PATTERN_KINDS)), ",").alias(
            "base_sha256"
        ),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
        *(
            _array_size(filter_secrets("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def license_notices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the licenses detected in each document, with each notice's span and differences from its template."""
    return find_licenses(DOCUMENTS.read(spark, data_folder))


def deduplicated_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line in the corpus."""
    return dedup_lines(DOCUMENTS.read(spark, data_folder))


def balanced_shards(
    spark: SparkSession, data_folder: str, shards: int = 16
) -> DataFrame:
    """Rebalance the table into shards of near-equal byte size and return each document's location."""
    source_table = ShardedTable.adopt(spark, DOCUMENTS.path(data_folder), shards)
    resharded_table = source_table.reshard(
        new_scratch_path(spark, "shards"), source_table.even_capacities(shards)
    )
    return resharded_table.rows().select(
        "doc.doc_id",
        row_size(col("doc.text")).alias("size"),
        crc32(encode_utf8("doc.text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_file_contents(
    spark: SparkSession, data_folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write Huffman-coded token files and read back each document's offset, token count and checksum."""
    tokenizer = LowerCaseWordTokenizer(
        vocabulary_path(WORD_VOCABULARY, tokenizer_folder)
    )
    folder = new_scratch_path(spark, "token-files")
    write_token_files(DOCUMENTS.read(spark, data_folder), folder, tokenizer, end_id=1)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return find_exact_duplicates(
        DOCUMENTS.read(spark, data_folder), KeepPolicy.LARGEST_ID
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""


def near_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (edges: Hamming distance <= 3)."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(DOCUMENTS.read(spark, data_folder)).select(
        "doc_id", fingerprint, "component_id"
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _sha256_joined(values: Column, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)

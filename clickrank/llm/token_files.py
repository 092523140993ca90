"""Read and write a tokenized corpus as Huffman-encoded files.

The output folder contains two Parquet tables:

``code``
    A single row with ``lengths`` (one byte per token id, giving its canonical code length in bits) and
    ``block_tokens``. It is written last, so a folder without it is incomplete.
``documents``
    One row per document, sorted by ``doc_id`` within and across files: ``start`` (global token offset), ``n_tokens``,
    the encoded ``data``, and ``checkpoints`` (the bit offset of each block of ``block_tokens`` tokens). Blocks can be
    decoded independently.

Texts are tokenized once and encoded before sorting, so they are shuffled only once, in compressed form.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from clickrank.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    map_batches,
    iter_slices,
)
from clickrank.llm.columns import encode_utf8
from clickrank.llm.huffman import EncodedDocuments, HuffmanCode, compute_code_lengths
from clickrank.llm.ranges import Ranges
from clickrank.llm.tokenizing import TOKENIZER_SLICE_BYTES, Tokenizer
from clickrank.storage.workspace import materialize, scratch_space

_SORT_KEY = ["doc_id", "text_hash", "row"]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize each input row, append ``end_id`` and write the encoded token ids to a new ``folder``.

    The Huffman code is built from corpus-wide token counts. Null or empty text produces only ``end_id``. Null document
    ids sort first, ties are broken by text hash, and duplicate rows are preserved. Empty input produces empty files.
    """
    if end_id < 0 or block_tokens < 1:
        raise ValueError(
            "end_id must not be negative and block_tokens must be positive"
        )
    spark = docs.sparkSession
    id_count = max(tokenizer.vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(id_count - 1)
    packed = map_batches(
        encode_utf8(),
        partial(_tokenize_and_pack, tokenizer, end_id, id_type),
        "binary",
        TOKENIZER_SLICE_BYTES,
    )
    tokenized = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), packed.alias("ids")
    ).withColumns(
        {
            "row": monotonically_increasing_id(),
            "n_tokens": (length("ids") / id_type.itemsize).cast("long"),
        }
    )
    with scratch_space(spark, "token-ids"):
        tokenized = materialize(tokenized, compression="zstd")
        lengths = compute_code_lengths(
            _count_token_ids(tokenized, id_type, id_count), max_bits
        )
        encode = partial(_encode_documents, HuffmanCode(lengths, block_tokens), id_type)
        encoded = map_batches(
            col("ids"), encode, "struct<checkpoints: array<long>, data: binary>"
        )
        sorted_docs = _sort_with_offsets(
            tokenized.withColumn("coded", encoded).drop("ids"), tokenized
        )
        documents = sorted_docs.select("doc_id", "start", "n_tokens", "coded.*")
        documents.write.parquet(f"{folder}/documents", compression="none")
    code_columns = lit(lengths.tobytes()).alias("lengths"), lit(block_tokens).alias(
        "block_tokens"
    )
    spark.range(0, 1, numPartitions=1).select(*code_columns).write.parquet(
        f"{folder}/code"
    )


def read_token_files(
    spark: SparkSession, folder: str, tokens: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32).

    If a ``tokens`` range is given, only the documents that overlap it are read and decoded.
    """
    lengths, block_tokens = spark.read.parquet(f"{folder}/code").first()
    code = HuffmanCode(np.frombuffer(lengths, np.uint8), block_tokens)
    documents = spark.read.parquet(f"{folder}/documents")
    if tokens is not None:
        start = col("start")
        documents = documents.filter(
            (start < tokens.stop) & (start + col("n_tokens") > tokens.start)
        )
    ids = map_batches(
        struct("n_tokens", "checkpoints", "data"),
        partial(_decode_documents, code),
        "binary",
    )
    return documents.select("doc_id", "start", "n_tokens", ids.alias("ids"))


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, id_count: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_count, np.int64)
        for batch in batches:
            for packed in iter_slices(batch["ids"]):
                counts += np.bincount(
                    flatten_binary_array(packed)[0].view(id_type), minlength=id_count
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(id_count, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _sort_with_offsets(df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Sort ``df`` globally and add the ``start`` token offset. ``sizes_df`` has the same rows but is cheap to read."""
    key = struct(*_SORT_KEY)
    ranges = Ranges.sampled(sizes_df, key)
    totals = dict(
        sizes_df.select(ranges.of(key).alias("range"), "n_tokens")
        .groupBy("range")
        .sum("n_tokens")
        .collect()
    )
    range_starts = list(
        accumulate(
            (totals.get(range_id, 0) for range_id in range(ranges.count)), initial=0
        )
    )
    range_offset = get(from_json(lit(str(range_starts)), "array<long>"), "range")
    running_window = (
        Window.partitionBy("range")
        .orderBy(*_SORT_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("range", ranges.of(key))
        .repartitionById(ranges.count, "range")
        .withColumn(
            "start",
            range_offset + F.sum("n_tokens").over(running_window) - col("n_tokens"),
        )
    )


def _tokenize_and_pack(
    tokenizer: Tokenizer, end_id: int, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    ids, offsets = flatten_list_array(tokenizer.encode(texts))
    return build_binary_array(
        np.insert(ids.astype(id_type), offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
    )


def _encode_documents(
    code: HuffmanCode, id_type: np.dtype, packed: pa.Array
) -> pa.StructArray:
    data, offsets = flatten_binary_array(packed)
    encoded = code.encode(data.view(id_type), offsets // id_type.itemsize)
    columns = [
        build_list_array(encoded.checkpoints, encoded.checkpoint_bounds),
        build_binary_array(encoded.data, encoded.data_bounds),
    ]
    return pa.StructArray.from_arrays(columns, ["checkpoints", "data"])


def _decode_documents(code: HuffmanCode, documents: pa.StructArray) -> pa.Array:
    counts = documents.field("n_tokens").to_numpy()
    encoded = EncodedDocuments(
        *flatten_binary_array(documents.field("data")),
        *flatten_list_array(documents.field("checkpoints")),
    )
    return build_binary_array(code.decode(encoded, counts), lengths_to_offsets(counts))

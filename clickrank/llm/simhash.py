"""Near-duplicate detection with 64-bit SimHash fingerprints and a Gray-order hierarchical index.

The upper levels of the index are tables. A node covers the distinct fingerprints whose Gray ranks share a prefix and
records their common bits. Nodes are split until each fits in a task, and node pairs are pruned at each level using a
lower bound on their Hamming distance. Each remaining block pair is sent to a task, which continues the same search
down to individual fingerprints. The search is exact.

Fingerprints are deduplicated before indexing and tasks return spanning edges, which avoids enumerating all pairs
within a cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
)

from clickrank.llm.batches import map_values
from clickrank.llm.columns import nulls_last, encode_utf8, row_struct
from clickrank.llm.gray_index import GRAY_SHIFTS, GrayIndex
from clickrank.llm.passages import stream_words
from clickrank.llm.ranges import shuffle_partitions
from clickrank.operators.graphs import connected_components
from clickrank.operators.joins import join_lookup, join_materialized_lookup
from clickrank.storage.workspace import materialize, stores_only_result

_BITS_PER_LEVEL = 4
_VOTES_PER_STEP = 1 << 14


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and near-duplicate matching."""

    shingle_words: int = 3
    max_distance: int = 3
    """Maximum Hamming distance at which two fingerprints are linked."""
    seed: int = 42
    block_size: int = 500_000
    """Maximum fingerprints per block. A task holds two blocks at a time. Does not affect the result."""

    def __post_init__(self):
        if self.shingle_words < 1 or self.block_size < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and block_size must be positive, and max_distance not negative"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

        The text is lowercased (A-Z only) and split on ASCII whitespace. Text with fewer than ``shingle_words`` words
        forms a single shingle, and text with no words hashes to zero.
        """
        words = stream_words(text.lower())
        head = list(islice(words, self.shingle_words))
        shingles = zip(
            *(
                islice(it, start, None)
                for start, it in enumerate(tee(chain(head, words), len(head)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_STEP):
            bits = np.unpackbits(hashes[start : start + _VOTES_PER_STEP].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


DEFAULT_SIMHASH_CONFIG = SimHashConfig()


def find_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each input row.

    The component id is the smallest ``doc_id`` in the connected component, with nulls sorted last. Exactly one row
    with that id is kept, even if the id is duplicated. Null and empty texts have fingerprint zero and are matched
    like any other text.
    """
    return _assign_components(docs, lit(True), simhash).select(
        "doc_id", "fingerprint", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, unchanged."""
    return (
        _assign_components(docs, row_struct(), simhash)
        .filter("kept")
        .select("carried.*")
    )


def link_fingerprints(
    rows: DataFrame, simhash: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return ``source``/``target`` edges spanning each connected component of near-duplicate ``fingerprint`` values."""
    blocks, pairs = _build_candidate_blocks(
        materialize(rows.select("fingerprint").distinct()), simhash
    )
    return (
        pairs.join(blocks.toDF("left", "left_block"), "left")
        .repartition(shuffle_partitions(rows.sparkSession), "right")
        .join(blocks.toDF("right", "right_block"), "right")
        .select(
            "left_block",
            when(col("left") != col("right"), col("right_block")).alias("right_block"),
        )
        .mapInArrow(
            partial(_search_blocks, simhash.max_distance), "source long, target long"
        )
    )


def _assign_components(
    docs: DataFrame, payload: Column, simhash: SimHashConfig
) -> DataFrame:
    rows = materialize(
        docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            map_values(encode_utf8(), simhash.fingerprint, "long").alias("fingerprint"),
            payload.alias("carried"),
        )
    )
    return join_materialized_lookup(
        rows, _select_representatives(rows, simhash), ["fingerprint"], "left"
    ).withColumns(
        {
            "component_id": coalesce("leader_id", "doc_id"),
            "kept": coalesce("leader_row", "row") == col("row"),
        }
    )


@stores_only_result
def _select_representatives(rows: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Map each fingerprint to the id and row of its component's representative, omitting single-row components."""
    components = connected_components(
        link_fingerprints(rows, simhash)
    ).withColumnRenamed("node", "fingerprint")
    sort_key = struct(nulls_last(col("doc_id")).alias("id"), "row")
    members = materialize(
        rows.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return join_lookup(members, representatives, ["component"]).select(
        "fingerprint",
        col("leader.id.value").alias("leader_id"),
        col("leader.row").alias("leader_row"),
    )


def _build_candidate_blocks(
    fingerprints: DataFrame, simhash: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint blocks and candidate block pairs. A node's id is the lowest Gray rank in its range."""
    rows = fingerprints.withColumns(
        {"rank": col("fingerprint"), "node": lit(0).cast("long"), "full": lit(True)}
    )
    for shift in GRAY_SHIFTS:
        rows = rows.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    pairs = (
        fingerprints.sparkSession.range(0, 1, numPartitions=1)
        .select("id", "id")
        .toDF("left", "right")
    )

    for suffix_bits in range(64 - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        child = when(col("full"), col("rank").bitwiseAND(-1 << suffix_bits)).otherwise(
            col("node")
        )
        rows = rows.select(
            "fingerprint", "rank", col("node").alias("parent"), child.alias("node")
        )
        nodes = materialize(
            rows.groupBy("parent", "node").agg(
                bit_and("fingerprint").alias("ones"),
                bitwise_not(bit_or("fingerprint")).alias("zeros"),
                (count("*") > simhash.block_size).alias("full"),
            )
        )
        pairs = materialize(_expand_candidate_pairs(pairs, nodes, simhash.max_distance))
        if nodes.filter("full").isEmpty():
            break
        rows = join_materialized_lookup(rows, nodes.select("node", "full"), ["node"])
    return rows.groupBy("node").agg(collect_list("fingerprint")), pairs


def _expand_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    children = nodes.select("parent", struct("node", "ones", "zeros"))
    distance_lower_bound = expr(
        "bit_count((one.ones & other.zeros) | (one.zeros & other.ones))"
    )
    return (
        pairs.join(children.toDF("left", "one"), "left")
        .join(children.toDF("right", "other"), "right")
        .filter(
            (col("one.node") <= col("other.node"))
            & (distance_lower_bound <= max_distance)
        )
        .select(col("one.node").alias("left"), col("other.node").alias("right"))
    )


def _search_blocks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            blocks = [block.values.to_numpy() for block in pair if block.is_valid]
            # Two blocks have different prefixes, so they become the two children of the root.
            index = GrayIndex(np.concatenate(blocks).view(np.uint64))
            endpoints = index.spanning_links(max_distance, across=len(blocks) == 2)
            yield pa.record_batch(
                [endpoint.view(np.int64) for endpoint in endpoints],
                ["source", "target"],
            )

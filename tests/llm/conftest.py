import shutil

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def corpus_folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_folder):
    """The (doc_id, text) rows of the sample corpus."""
    table = pq.read_table(f"{corpus_folder}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def benchmark(corpus_folder):
    table = pq.read_table(f"{corpus_folder}/benchmark.parquet")
    return list(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def with_near_copies(spark, corpus_folder, corpus, tmp_path_factory):
    """The path and rows of the sample corpus plus near-duplicates of its longest texts, each with one word appended."""
    data_dir = tmp_path_factory.mktemp("near-copies")
    longest_rows = sorted(corpus, key=lambda row: len(row[1]))[-30:]
    near_duplicates = [(-1 - doc_id, f"{text} more") for doc_id, text in longest_rows]
    corpus_df = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    near_duplicates_df = make_documents_df(spark, near_duplicates).select(
        "doc_id", "text"
    )
    corpus_df.unionByName(near_duplicates_df, allowMissingColumns=True).coalesce(
        3
    ).write.parquet(f"{data_dir}/documents.parquet")
    shutil.copyfile(
        f"{corpus_folder}/benchmark.parquet", data_dir / "benchmark.parquet"
    )
    return str(data_dir), corpus + near_duplicates


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """A data directory with ``EDGE_CASE_ROWS`` as its documents and a benchmark that overlaps one of their texts."""
    data_dir = tmp_path_factory.mktemp("odd corpus")
    make_documents_df(spark, EDGE_CASE_ROWS).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_items = [(1, "anonymous twin"), (2, None), (None, "")]
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def odd_docs(spark, odd_folder):
    return spark.read.parquet(f"{odd_folder}/documents.parquet")


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from clickrank.plans.catalog import QUERIES
from tests.support import SCHEMAS, make_arrow_table


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    for table in SCHEMAS:
        pq.write_table(make_arrow_table(table, []), tmp_path / f"{table}.parquet")
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, str(tmp_path)).count(), QUERIES[name]
            )
            for name in QUERIES
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {name: outcome for name, outcome in outcomes.items() if outcome} == {
        "watermark_delay_losses": 10
    }

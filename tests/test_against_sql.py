"""Compare every query that has an exact result with its DuckDB reference SQL.

Each query runs on sample, empty and edge-case tables. The edge-case run disables broadcast joins
and forces salting to exercise the join plans used for large tables with skewed keys.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from playmart.operators.joins import ROWS_PER_SALT_SETTING
from playmart.registry import QUERIES
from tests.helpers import assert_same_rows, run_sql


def get_reference_sql(name: str) -> str | None:
    """Look up the constant named after the query in its sibling `sql` module, if there is one."""
    statements = vars(import_module("..sql", QUERIES[name].__module__))
    return statements.get(name.upper()) or statements.get(f"{name.upper()}_WITHOUT_IDS")


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected cases to a thread pool up front, since planning dominates jobs this small."""
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set(ROWS_PER_SALT_SETTING, "10")

    def run_query(name, data):
        return QUERIES[name](
            no_broadcast_spark if data == "awkward" else spark, folders[data]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, folders, name, data):
    actual = results[name, data].result()
    expected = run_sql(get_reference_sql(name), folders[data])
    assert expected.num_rows > 0 or data == "empty"
    if (
        "songplay_id" in actual.column_names
        and "songplay_id" not in expected.column_names
    ):
        assert len(actual["songplay_id"].drop_null().unique()) == expected.num_rows
        actual = actual.drop_columns("songplay_id")
    assert_same_rows(actual, expected)

"""Tests for publishing versions and loading tables into a store."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from kithgate import Store, Tables
from kithgate.sources.store import MAX_MERGES, Append, Merge
from kithgate.sources.tables import table_path
from tests.support import change, contacts, create_df, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def pairs(spark, *rows):
    return create_df(spark, "id bigint, value string", rows)


def test_appends_and_merges_apply_in_order_and_preserve_old_versions(spark, store):
    version = store.latest().publish({"t": pairs(spark, (1, "a"), (2, "b"))})
    version = version.publish({"t": Append(pairs(spark, (3, "c")))})
    version = version.publish(
        {"t": Merge(["id"], pairs(spark, (1, "x")), pairs(spark, (1, None), (3, None)))}
    )
    version.publish({"t": Append(pairs(spark, (3, "again")))})
    assert collect_sorted_rows(store.latest().read("t")) == [
        (1, "x"),
        (2, "b"),
        (3, "again"),
    ]
    assert collect_sorted_rows(store.version(2).read("t")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_repeated_merges_have_bounded_write_amplification(spark, store):
    store.latest().publish({"t": pairs(spark)})
    rows_written = []
    for key in range(3 * MAX_MERGES):
        latest_part = (
            store.latest()
            .publish({"t": Merge(["id"], pairs(spark, (key, "new")))})
            .entries["t"]["parts"][-1]
        )
        rows_written.append(
            spark.read.parquet(*latest_part["paths"]).where("_stays").count()
        )
    assert max(rows_written) == MAX_MERGES + 1 and sum(rows_written) <= 2 * len(
        rows_written
    )
    assert store.latest().read("t").count() == len(rows_written)


def test_read_since_prunes_earlier_date_partitions(spark, store):
    for days in ([1, 2], [2, 3], []):
        log_df = create_df(
            spark, "at timestamp_ntz", [(datetime(2024, 6, day, 12),) for day in days]
        )
        version = store.latest().publish({"log": Append(log_df, by_day="at")})
    recent_df = version.read("log", since=date(2024, 6, 3))
    assert (
        version.read("log").count(),
        recent_df.count(),
        len(recent_df.inputFiles()),
    ) == (4, 1, 1)
    assert version.read("log", since=date(2024, 6, 4)).isEmpty()


def test_publish_is_atomic_on_failure(spark, store):
    store.latest().publish({"t": pairs(spark, (1, "a"))})
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS value")
    with pytest.raises(PySparkException):
        store.latest().publish({"t": pairs(spark, (2, "b")), "u": failing_df})
    assert store.latest().number == 1
    assert collect_sorted_rows(store.latest().read("t")) == [(1, "a")]


def test_rejects_publish_from_stale_version(spark, store):
    stale_version = store.latest()
    store.latest().publish({"t": pairs(spark, (1, "first"))})
    with pytest.raises(FileExistsError):
        stale_version.publish({"t": pairs(spark, (1, "second"))})
    assert collect_sorted_rows(store.latest().read("t")) == [(1, "first")]


# The malformed records are synthetic test data.
MALFORMED_EXPORTS = {
    "csv": [
        "id,contact_id_a,contact_id_b,relationship_type_id,start_date,end_date,is_active,description,"
        "is_permission_a_b,is_permission_b_a,is_permission_a_b_v,is_permission_b_a_v,case_id,custom",
        '2,1,2,5,null,null,1,"cut off',
        "1,1,2,5,20240229,null,1,fine,0,,,,,",
        "3,1,2,5,20230229,null,1,,,,,,,",
        "4,1,2,5,null,null,yes,,,,,,,",
    ],
    "json": [
        '{"id": 2, "description": "cut off',
        '{"id": 1, "contact_id_a": 1, "contact_id_b": 2, "relationship_type_id": 5, "description": "fine"}',
        '{"id": 3, "contact_id_a": 1, "contact_id_b": 2, "relationship_type_id": 5, "start_date": "20230229"}',
        '{"id": 4, "contact_id_a": 1, "contact_id_b": 2, "relationship_type_id": 5, "is_active": "yes"}',
    ],
}


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_reads_json_and_orc_source_folders(spark, odd_source, tmp_path, file_format):
    history_df = Tables.from_folder(spark, odd_source).subscription_history
    history_df.write.save(
        table_path(str(tmp_path), "subscription_history", file_format), file_format
    )
    assert collect_sorted_rows(
        Tables.from_folder(spark, str(tmp_path), file_format).subscription_history
    ) == collect_sorted_rows(history_df)

"""Tests for the command-line interface."""

import pytest

from kithgate import Store
from kithgate.cli import JOBS, main
from tests.support import (
    change,
    contacts,
    request,
    collect_sorted_rows,
    tie,
    user,
    write_rows,
)


@pytest.fixture
def source(make_source):
    return make_source(
        contact=contacts(1, 2),
        capability=[user(1, "view_assigned")],
        contact_relationship=[tie(1, 1, 2, "a_b")],
    )


def test_access_decisions_reflect_snapshot_and_streamed_changes(
    spark, source, tmp_path
):
    store_dir, inbox_dir, requests_dir = (
        str(tmp_path / name) for name in ("store", "inbox", "requests")
    )
    write_rows(
        f"{inbox_dir}/1.parquet", "relationship_change", [change(1, "delete", 1)]
    )
    write_rows(
        f"{requests_dir}/1.parquet",
        "user_request",
        [request(1, "view", user_id=1, contact_id=2)],
    )

    def run_decide_requests() -> list[tuple]:
        main(
            [
                "decide-requests",
                "--store",
                store_dir,
                "--feed",
                requests_dir,
                "--date",
                "2024-07-01",
            ]
        )
        return collect_sorted_rows(
            Store(spark, store_dir).latest().read("access_decision"), "rule"
        )

    main(["load-snapshot", "--source", source, "--store", store_dir])
    assert run_decide_requests() == [("assigned",)]
    main(["follow-changes", "--store", store_dir, "--inbox", inbox_dir])
    assert run_decide_requests() == [("none",)]


def test_query_writes_its_result(spark, source, tmp_path):
    output_dir = str(tmp_path / "output")
    main(
        [
            "query",
            "access_closure",
            "--source",
            source,
            "--date",
            "2030-01-01",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [(1, 2, 1)]


def test_every_job_has_a_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)

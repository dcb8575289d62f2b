"""Tests for the command-line interface."""

import pytest

from lakeworks.__main__ import main
from lakeworks.plans import crm_sql
from tests.support import assert_matches_sql


def test_runs_job_by_name_and_saves_result(spark, awkward_dir, tmp_path):
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    result_path = str(tmp_path / "result")
    main(
        [
            "crm.snapshot_overwrite",
            awkward_dir,
            "--output-dir",
            str(tmp_path / "store"),
            "--save",
            result_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(result_path), awkward_dir, crm_sql.FULL_QUOTE_EXTRACT
    )
    assert (tmp_path / "store" / "Quote").is_dir()
    assert spark.conf.get("spark.sql.session.timeZone") == original_time_zone


@pytest.mark.parametrize(
    "arguments", [["crm.unknown", "x"], ["crm.merge_audit", "x", "--output-dir", "y"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)

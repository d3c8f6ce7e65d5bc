"""Tests for the command-line interface."""

import logging

import pytest

from rooftree.cli import JOBS, build_parser, main


@pytest.fixture(autouse=True)
def quiet_afterwards():
    yield
    logging.getLogger("rooftree").setLevel(logging.NOTSET)


def test_help_prints_usage_for_every_job(capsys):
    parser = build_parser()
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: rooftree" in capsys.readouterr().out


def test_job_logs_report_and_writes_output(spark, awkward, tmp_path, caplog):
    output = str(tmp_path / "result")
    main(
        [
            "extract_listings",
            "--source",
            awkward,
            "--target",
            str(tmp_path),
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 401
    assert "'n_rows': 401" in caplog.text

"""Tests for listing and running corpus queries from the command line."""

import pytest

from footfall.llm import __main__ as command_line
from footfall.llm import queries
from tests.compare import assert_frames_equal


def test_lists_and_runs_queries(spark, sample_data, target, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "near_duplicate_documents" in capsys.readouterr().out
    command_line.main(["url_verdicts", "--data", sample_data, "--output", target])
    assert_frames_equal(
        spark.read.parquet(target), queries.url_verdicts(spark, sample_data)
    )

"""Test the command-line interface."""

from __future__ import annotations

import pytest

from tests.comparing import assert_rows_equal
from tillroll.cli import discover_jobs, main
from tillroll.sources.store import Store


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()


def test_job_accepts_options_and_writes_result(spark, corner_shop, tmp_path):
    path_args = ["--input", corner_shop, "--output", str(tmp_path)]
    options = ["--targets", "Jeans (Sport)", "--top-n", "1"]
    assert main(["run", "recommend_for_labels", *path_args, *options]) == 0
    result = Store(spark, tmp_path).read("recommend_for_labels")
    assert_rows_equal(result, [("Jeans (Sport)", 1, "Dress (Formal)", 1)])


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "monthly_revenue", "--input", "in", "--output", "out", "--strict"])
    assert "monthly_revenue does not take --strict" in capsys.readouterr().err


def test_full_run_fails_fast_on_missing_inputs(spark, tmp_path, capsys):
    assert (
        main(["run", "--input", str(tmp_path), "--output", str(tmp_path / "out")]) == 1
    )
    assert "shop_reviews, sentiment_lexicon" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()

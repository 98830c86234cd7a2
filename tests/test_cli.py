"""Tests for the command-line interface."""

import pytest

from proportia.cli import main


def test_default_job_shows_score_distribution(spark, small_data, capsys):
    main(["--data", small_data])
    assert "Very Close" in capsys.readouterr().out


def test_list_prints_jobs_with_descriptions(capsys):
    main(["--list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "twelve" in descriptions["score_histogram"]
    assert (
        "stream_daily_scans" in descriptions and "stored_clusters" not in descriptions
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["person_bin"],
        ["ranked_page", "--set", "page_no=x"],
        ["--set", "k=2"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--data", "anywhere"])

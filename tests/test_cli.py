"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from landfall.cli import build_parser, main
from landfall.operators.html import Step
from landfall.plans.events.translations import dry_run_translator
from tests.helpers import MONDAY, TUESDAY


def test_runs_job_with_given_options(spark, sources, tmp_path, output, capsys):
    save_path = str(tmp_path / "result")
    path_args = ["--source", sources["odd"], "--output", output]
    main(
        [
            "city_master",
            *path_args,
            "--snapshot-date",
            "2024-03-04",
            "--save",
            save_path,
        ]
    )
    assert list(Path(output).glob("city_master/processed_date=2024-03-04/*.csv"))
    assert (
        spark.read.parquet(save_path).count()
        and "continent_name" in capsys.readouterr().out
    )


def test_strict_country_resolution_fails_on_unknown_country(spark, sources):
    with pytest.raises(Exception, match="unknown country"):
        main(["resolve_country_codes", "--source", sources["odd"], "--strict"])


def test_options_are_converted_to_job_parameter_types():
    command = "translate_new_events --source s --output o --feed-dates 2024-03-04 2024-03-05 --translator"
    options = build_parser().parse_args(
        [*command.split(), "landfall.plans.events.translations:dry_run_translator"]
    )
    assert (
        options.feed_dates == [MONDAY, TUESDAY]
        and options.translator is dry_run_translator
    )
    assert "market" not in options

    chains = '{"links": [{"tag": "a", "index": null}]}'
    options = build_parser().parse_args(
        ["select_html_elements", "--source", "s", "--chains", chains]
    )
    assert options.chains == {"links": [Step("a", index=None)]}


def test_job_that_writes_data_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["city_master", "--source", "s"])
    assert "--output" in capsys.readouterr().err

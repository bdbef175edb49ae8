"""Tests for the command-line interface."""

import inspect

import pytest

from tallygrove import cli
from tallygrove.queries import named_queries
from tests.support import rows


@pytest.mark.parametrize(
    "command",
    [
        "report-files trials companies --by-header",
        "report-archives zips --year 2020",
        "report-catalog trials companies --database registry",
        "reconcile trials companies",
        "merge-snapshots tables current",
        "profile files --separator ;",
        "profile-faults faults --sensors 20",
        "classify-faults faults model --replace",
        "score-faults faults model",
        "train-by-header faults models --replace",
        "score-by-header faults models/forest",
    ],
)
def test_parsed_arguments_match_job_signature(command):
    arguments = vars(cli._build_parser().parse_args(command.split()))
    job_kwargs = {
        name: value
        for name, value in arguments.items()
        if f"--{name}" not in cli._COMMON_OPTIONS
    }
    inspect.signature(job_kwargs.pop("job")).bind(spark=None, **job_kwargs)


def test_named_queries_are_listed_and_run(spark, awkward_dir, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        named_queries()
    )
    cli.main(["query", "distinct_study_count", awkward_dir])
    assert "n_studies" in capsys.readouterr().out


def test_stream_command_processes_available_data(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["stream", "completed-per-month", awkward_dir, str(tmp_path), "--year", "2020"]
    )
    assert "Dec" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--model"):
        cli.main(["stream", "predictions", awkward_dir, str(tmp_path)])

"""Tests for the command-line interface."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from logfold.cli import build_parser, discover_commands, main
from logfold.sources.datasets import VOTES
from logfold.sources.outputs import read_table
from logfold.streaming.broker import KafkaBroker
from logfold.streaming.counts import read_counts
from tests import examples
from tests.support import deliver, collect_sorted_rows, write_data_dir


def test_every_command_has_help(capsys):
    parser = build_parser()
    for name in discover_commands():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_every_command_is_documented():
    documented_names = re.findall(
        r"`([a-z-]+)`", (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    )
    assert set(discover_commands()) <= set(documented_names)


def test_options_are_converted_to_parameter_types():
    parse = build_parser().parse_args
    assert parse(
        "compact-profile-log --data-dir d --keep-deletes 90".split()
    ).keep_deletes == timedelta(seconds=90)
    topic_args = parse(
        "run-between-topics --broker host:1 --work-dir w --topic-names lines=chat".split()
    )
    assert topic_args.broker == KafkaBroker("host:1") and dict(
        topic_args.topic_names
    ) == {"lines": "chat"}
    client_flags = "--client-settings a.b=c=d --max-records-per-batch 5"
    client_args = parse(
        f"run-between-topics --broker host:1 --work-dir w {client_flags}".split()
    )
    assert (client_args.client_settings, client_args.max_records_per_batch) == (
        [["a.b", "c=d"]],
        5,
    )


def test_report_can_be_written_as_table(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", {VOTES: examples.VOTES})
    output_dir = str(tmp_path / "out")
    main(
        [
            "latest-color-by-user",
            "--data-dir",
            data_dir,
            "--output-dir",
            output_dir,
            "--colors",
            "yellow",
            "blue",
        ],
        spark,
    )
    assert collect_sorted_rows(read_table(spark, output_dir)) == [
        ("ann", "blue", 1),
        ("ben", "yellow", 5),
    ]


def test_streaming_application_processes_available_data_and_stops(spark, tmp_path):
    deliver(tmp_path / "source", [(1, None, "GO go")])
    main(
        [
            "run-word-count",
            *(
                f"--{name}={tmp_path / name}"
                for name in ("source", "output", "checkpoint")
            ),
        ],
        spark,
    )
    assert collect_sorted_rows(
        read_counts(spark, str(tmp_path / "output"), "word")
    ) == [("go", 2)]

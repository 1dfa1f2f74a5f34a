"""End-to-end CLI tests covering argument parsing, persisted output and exit codes."""

import json

import pytest

from rekindle.cli import DONE, NEEDS_ATTENTION, TRY_AGAIN, main
from tests.support import events, profile, score, segment, values, write_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        renter_profiles=[profile("a"), profile("b")],
        renter_activity=events("a") + events("b"),
        renter_send_scores=[score("a", 0.9), score("b", 0.4)],
    )


@pytest.fixture
def run(data_dir, tmp_path, capsys):
    def run_cli(*options, day="2025-04-29"):
        common_args = [
            "--data",
            data_dir,
            "--state",
            str(tmp_path / "state"),
            "--run-date",
            day,
        ]
        exit_code = main(
            [
                "run",
                *common_args,
                "--provider",
                "rekindle.delivery.stand_ins:accepting",
                *options,
            ]
        )
        results = map(json.loads, capsys.readouterr().out.splitlines())
        return exit_code, [
            (result["status"], result["total_sent"]) for result in results
        ]

    return run_cli


def test_job_accepts_settings_as_cli_options(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--threshold",
        "0.5",
        "--cutoff",
        "2025-04-29T04:00",
        "--run-date",
        "2025-04-29",
        "--save",
        output_path,
    ]
    assert main(["job", "audience_as_of_cutoff", "--data", data_dir, *options]) == DONE
    assert values(spark.read.parquet(output_path)) == ["a"]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "provider_error_rate" in capsys.readouterr().out


def test_exit_code_indicates_whether_run_is_retryable(run):
    assert run("--campaign", "spring", day="2999-01-01") == (
        TRY_AGAIN,
        [("waiting", 0)],
    )
    assert run("--campaign", "spring", day="2025-04-30") == (
        NEEDS_ATTENTION,
        [("model_missing", 0)],
    )
    assert run("--campaign", "spring", "--threshold", "1") == (
        NEEDS_ATTENTION,
        [("empty", 0)],
    )
    assert run("--campaign", "spring", "--provider", "builtins:len") == (
        TRY_AGAIN,
        [("completed", 0)],
    )
    assert run("--campaign", "spring") == (DONE, [("completed", 2)])
    assert run("--campaign", "spring", "--once") == (DONE, [("already_done", 0)])


def test_replays_failed_sends_and_compacts_sent_log(
    spark, run, data_dir, tmp_path, capsys
):
    run("--campaign", "spring", "--provider", "builtins:len", "--recount-days", "7")
    state_args = ["--state", str(tmp_path / "state")]
    provider_args = ["--provider", "rekindle.delivery.stand_ins:accepting"]
    assert (
        main(
            [
                "replay",
                "--data",
                data_dir,
                *state_args,
                "--run-date",
                "2025-04-29",
                *provider_args,
            ]
        )
        == DONE
    )
    assert json.loads(capsys.readouterr().out) == {"sent": 2}
    assert values(
        spark.read.parquet(str(tmp_path / "state" / "send_attempts")), "status_code"
    ) == [None, 200]
    assert main(["compact", *state_args]) == DONE
    for name in ("sent_log", "search_counts"):
        assert values(spark.read.parquet(str(tmp_path / "state" / name))) == ["a", "b"]


def test_run_uses_segments_file_score_sources_and_sent_log_files(
    run, data_dir, tmp_path
):
    registry = {"segments": [segment("spring", model_table="growth.scores")]}
    (tmp_path / "segments.yaml").write_text(json.dumps(registry))
    (tmp_path / "sent.json").write_text('{"spring": ["a"]}')
    options = [
        "--segments-file",
        str(tmp_path / "segments.yaml"),
        "--sent-log-files",
        str(tmp_path / "sent.json"),
    ]
    options += [
        "--score-sources",
        f"growth.scores={data_dir}/renter_send_scores.parquet",
    ]
    assert run(*options, "--best-first", "--at-most-once") == (DONE, [("completed", 1)])


def test_rejects_percentage_threshold_before_sending(run):
    with pytest.raises(ValueError, match="from 0 to 1"):
        run("--campaign", "spring", "--threshold", "35")

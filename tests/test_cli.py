"""Tests for the command-line interface."""

import pytest

from holdfast import cli
from holdfast.sources.store import Store
from tests.support import parse_timestamp, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: holdfast {command}" in capsys.readouterr().out


def test_job_runs_and_folders_command_lists_its_output(
    awkward_source, tmp_path, capsys
):
    path_args = ["--source", awkward_source, "--target", str(tmp_path)]
    cli.main(
        ["warehouse-campaign", *path_args, "--as-of", "2024-02-15", "--budget", "0.1"]
    )
    assert "contact_rank" in capsys.readouterr().out
    cli.main(["folders", "--store-path", str(tmp_path)])
    assert f"active_customer_campaign\t{tmp_path}/v000001" in capsys.readouterr().out


def test_streaming_command_accepts_files_per_batch(awkward_source, tmp_path, capsys):
    tickets_arg = f"--tickets-path={awkward_source}/support_tickets.parquet"
    cli.main(
        ["stream-alerts", tickets_arg, f"--target={tmp_path}", "--files-per-batch=1"]
    )
    capsys.readouterr()
    cli.main(["show", "--store-path", str(tmp_path), "--dataset", "support_alerts"])
    output = capsys.readouterr().out
    assert "crossed_at" in output and "_version" not in output


def test_runs_named_queries_and_ad_hoc_sql(awkward_source, tmp_path, capsys):
    source_arg = f"--source={awkward_source}"
    cli.main(["report", "--name=scores.auc_roc", source_arg, f"--target={tmp_path}"])
    assert "n_churners" in capsys.readouterr().out
    join_sql = "SELECT count(*) FROM churn_feature_base JOIN churn_predictions USING (customer_id)"
    cli.main(["sql", source_arg, f"--statement={join_sql}"])
    assert " 63|" in capsys.readouterr().out


def test_listed_query_is_written_for_as_of_date(awkward_source, tmp_path, capsys):
    cli.main(["queries"])
    assert "history.cohort_retention\n    How many" in capsys.readouterr().out
    io_args = [
        f"--source={awkward_source}",
        f"--target={tmp_path}",
        "--file-format=csv",
    ]
    cli.main(
        ["report", "--name=history.cohort_retention", *io_args, "--as-of=2023-04-01"]
    )
    lines = "".join(file.read_text() for file in tmp_path.rglob("*.csv")).splitlines()
    assert {line.split(",")[0] for line in lines} == {"signup_month", "2023-03-01"}


def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="has no table customers"):
        cli.main(
            ["warehouse-reports", "--source", str(tmp_path), "--target", str(tmp_path)]
        )


def test_as_of_is_rejected_for_query_without_date_parameter(tmp_path):
    path_args = [f"--source={tmp_path}", f"--target={tmp_path}"]
    with pytest.raises(SystemExit, match="scores.auc_roc takes no --as-of"):
        cli.main(["report", "--name=scores.auc_roc", *path_args, "--as-of=2023-04-01"])


@pytest.mark.parametrize("options, n_days", [([], 11), (["--log-start=2020-01-09"], 3)])
def test_log_start_defaults_to_earliest_session_unless_overridden(
    spark, tmp_path, options, n_days
):
    folder = write_tables(
        tmp_path, login_sessions=[(1, "a", 1.0, parse_timestamp("2020-01-01"))]
    )
    query_args = [
        "--name=history.approx_rolling_active_customers",
        "--as-of=2020-02-10",
    ]
    cli.main(
        ["report", *query_args, f"--source={folder}", f"--target={folder}", *options]
    )
    assert (
        Store(spark, folder).read("approx_rolling_active_customers").count() == n_days
    )

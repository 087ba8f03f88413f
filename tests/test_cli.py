"""End-to-end CLI tests that run the pipeline stages in sequence, as a user would."""

import pytest

from tests.compare import collect_sorted_tuples
from tests.rows import body, record
from veilmart.catalog import discover_queries
from veilmart.cli import main

SETTINGS_ARGS = ["--provider", "gmail.example", "--as-of", "2024-07-01"]

EXPECTED_DASHBOARDS = """\
                       Data Quality Dashboard
====================================================================
Summary
  Total records                                                    3
  Valid records                                                    3
  Overall quality score                                       90.00%

Fields
  Field                Completeness     Uniqueness   Format validity
  email_provider            100.00%         66.67%           100.00%
  country                   100.00%         66.67%           100.00%
  age_group                 100.00%         66.67%           100.00%

                        Analytics Dashboard
====================================================================
Share of gmail.example users
  In Germany                                                   50.0%
  Over 60                                                     100.0%

Top countries by gmail.example users
  Rank  Country                                                Users
  1     Germany                                                    1
  2     Peru                                                       1
"""


@pytest.fixture
def fetch_arguments(spark, workspace, tmp_path):
    """Return CLI arguments to fetch two saved pages. The fourth record fails the data tests if loaded."""
    pages = [
        body(record(1), record(2, email="orla@post.example")),
        body(record(3, country="Peru", birthday="1950-01-01"), record(4, email=None)),
    ]
    for page_no, page in enumerate(pages):
        (tmp_path / f"page-{page_no}.json").write_text(page)
    return [
        workspace.root,
        "--pages",
        str(tmp_path),
        "--batch-size",
        "2",
        *SETTINGS_ARGS,
    ]


def test_pipeline_commands_end_to_end(workspace, fetch_arguments, capsys):
    table_path = workspace.path("persons")
    assert main(["fetch", *fetch_arguments, "--total", "3"]) == 0
    assert main(["models", table_path, *SETTINGS_ARGS]) == 0
    assert "|persons_location   |Peru " in capsys.readouterr().out
    assert (
        main(["models", table_path, "--sql", "SELECT max(age_group) FROM stg_persons"])
        == 0
    )
    assert "|[61-80] " in capsys.readouterr().out
    assert main(["test", table_path]) == 0
    assert main(["report", table_path, *SETTINGS_ARGS]) == 0
    assert capsys.readouterr().out.endswith(EXPECTED_DASHBOARDS)

    assert main(["fetch", *fetch_arguments, "--total", "3"]) == 1
    assert "nothing was inserted: id_already_stored" in capsys.readouterr().err
    assert main(["rebuild", workspace.root, *SETTINGS_ARGS]) == 0
    assert main(["report", table_path, *SETTINGS_ARGS]) == 0
    assert capsys.readouterr().out.endswith(EXPECTED_DASHBOARDS)

    assert main(["publish", workspace.root, *SETTINGS_ARGS]) == 0
    assert (
        main(
            ["sql", workspace.root, "SELECT total_users * 111 FROM persons_email_usage"]
        )
        == 0
    )
    assert "222" in capsys.readouterr().out
    for _ in range(2):
        assert main(["clean", workspace.root]) == 0
    assert (
        main(["report", table_path])
        == main(["sql", workspace.root, "FROM persons"])
        == 1
    )
    assert main(["fetch", *fetch_arguments, "--total", "3"]) == 0


def test_report_rejects_table_with_multiple_runs(spark, tmp_path, capsys):
    spark.range(2).selectExpr("id AS run_id", "1L AS id").write.parquet(
        str(tmp_path / "runs")
    )
    assert main(["report", str(tmp_path / "runs")]) == 1
    assert "several runs" in capsys.readouterr().err


def test_refresh_reports_only_if_data_tests_pass(fetch_arguments, capsys, monkeypatch):
    monkeypatch.setenv("TOTAL", "4")
    assert main(["refresh", *fetch_arguments]) == 1
    captured = capsys.readouterr()
    assert "not_null(email_provider): 1" in captured.err and captured.out == ""
    assert main(["refresh", *fetch_arguments, "--total", "3"]) == 0
    assert capsys.readouterr().out == EXPECTED_DASHBOARDS


def test_invalid_input_fails_with_error_message(
    fetch_arguments, awkward_dir, tmp_path, capsys
):
    (tmp_path / "none").mkdir()
    fetch_url_args = ["fetch", fetch_arguments[0], "--url"]
    error_cases = {
        "url must be": [*fetch_url_args, "source.example"],
        "tasks and connections": [
            *fetch_url_args,
            "https://source.example",
            "--tasks",
            "0",
        ],
        "none/persons.parquet": ["run", "stg_persons", str(tmp_path / "none")],
        "gender must be": ["fetch", *fetch_arguments, "--gender", "Male"],
        "delivered no records": [
            "fetch",
            fetch_arguments[0],
            "--pages",
            str(tmp_path / "none"),
        ],
        "there is no table": ["report", str(tmp_path / "missing")],
        "data tests failed": ["test", f"{awkward_dir}/persons.parquet"],
    }
    for message, arguments in error_cases.items():
        assert main(arguments) == 1
        assert message in capsys.readouterr().err


def test_queries_can_be_listed_described_and_run(
    spark, workspace, awkward_dir, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert main(["describe", "load_masked_persons"]) == 0
    assert "quarantine" in capsys.readouterr().out
    command = [
        "run",
        "load_masked_persons",
        awkward_dir,
        "--workspace",
        workspace.root,
        *SETTINGS_ARGS,
    ]
    assert main(command) == 0
    assert main([*command, "--output", str(tmp_path / "result")]) == 0
    written_df = spark.read.parquet(str(tmp_path / "result"))
    assert (
        collect_sorted_tuples(written_df)
        == collect_sorted_tuples(workspace.table("persons").read())
        != []
    )

"""Options, requests, retries and landing. Hosts and broken answers are made up for the tests."""

import io
import json
import logging
import subprocess
import sys
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from tests.compare import read_input_rows, collect_sorted_tuples
from tests.rows import body, make_dataframe, record, response, run
from veilmart.errors import InvalidOptionsError, MissingTableError
from veilmart.sources import web
from veilmart.sources.dataset import read_table
from veilmart.sources.landing import land_runs
from veilmart.sources.responses import REQUEST_KEY, page_outcomes, parse_response_log
from veilmart.sources.runs import RunOptions, build_page_requests
from veilmart.sources.saved import SavedPageSource

PAGE = {"run_id": 1, "page_no": 3, "gender": "male", "quantity": 10, "request_seed": 3}


@pytest.mark.parametrize(
    ("options", "named"),
    [
        ({"total": 0}, "total"),
        ({"gender": "Male"}, "gender"),
        ({"batch_size": -1}, "batch_size"),
        ({"total": -1, "gender": "other"}, "total"),
    ],
)
def test_rejects_invalid_options(options, named):
    with pytest.raises(InvalidOptionsError, match=named):
        RunOptions(**options)


def test_large_run_generates_contiguous_page_requests(spark):
    requests = build_page_requests(RunOptions("female", 3, 3_000_001).as_runs(spark, 1))
    agg_exprs = [
        "count(*)",
        "count(DISTINCT page_no)",
        "max(page_no)",
        "sum(wanted)",
        "min(quantity)",
    ]
    assert collect_sorted_tuples(requests.selectExpr(*agg_exprs)) == [
        (10**6 + 1, 10**6 + 1, 10**6, 3_000_001, 3)
    ]


def test_request_url_includes_gender_quantity_and_seed(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return addinfourl(io.BytesIO("{}".encode("utf-8-sig")), {}, url, 200)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.HttpTransport("https://source.example/persons")(PAGE, 20.0) == (
        200,
        "{}",
    )
    assert calls == [
        ("https://source.example/persons?gender=male&_quantity=10&_seed=3", 20.0)
    ]


def test_transport_returns_http_error_as_response(monkeypatch):
    def fake_urlopen(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.HttpTransport("https://source.example/persons")(PAGE, 20.0) == (
        429,
        "later",
    )


@pytest.mark.parametrize(
    ("answers", "waits"),
    [
        ([(200, body(code=500))], []),
        ([TimeoutError(), (200, body())], [1.0]),
        ([(503, body()), (200, '{"data": [1'), (299, body())], [1.0, 2.0]),
        ([(200, '{"data": [NaN]}'), (200, "{}"), ConnectionResetError()], [1.0, 2.0]),
    ],
)
def test_page_request_makes_up_to_three_attempts_with_backoff(
    monkeypatch, answers, waits
):
    sleep_calls, outcomes = [], iter(answers)
    monkeypatch.setattr(web.time, "sleep", sleep_calls.append)

    def transport(page, timeout):
        assert timeout == 20.0
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    log = web.request_page(PAGE, transport, web.RetryPolicy())
    statuses = [
        None if isinstance(outcome, Exception) else outcome[0] for outcome in answers
    ]
    assert [(row["attempt"], row["http_status"]) for row in log] == list(
        enumerate(statuses, 1)
    )
    assert sleep_calls == waits


def test_failed_page_does_not_affect_other_pages(spark):
    def transport(page, timeout):
        if page["request_seed"] == 1:
            raise TimeoutError
        return 200, json.dumps({"data": [{}] * page["quantity"]})

    source = web.WebSource(transport, web.RetryPolicy(waits=(0.0, 0.0)), tasks=2)
    log = source.fetch(
        build_page_requests(RunOptions(batch_size=4, total=10).as_runs(spark, 1))
    )
    assert collect_sorted_tuples(
        page_outcomes(parse_response_log(log)),
        "page_no",
        "attempts",
        "outcome",
        "records",
    ) == [
        (0, 1, "fetched", 4),
        (1, 3, "failed", None),
        (2, 1, "fetched", 4),
    ]


def test_web_source_unpickles_without_veilmart_installed():
    pickled_source = cloudpickle.dumps(
        web.WebSource(web.HttpTransport("https://source.example"))
    )
    script = "import pickle, sys; sys.modules['veilmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_source, check=True, timeout=60
    )


def test_fetcher_and_parser_accept_the_same_responses(spark, data_dir):
    one_retry = web.RetryPolicy(waits=(0.0,))

    def succeeds_without_retry(row):
        http_response = row["http_status"], row["body"]
        return (
            len(web.request_page(PAGE, lambda page, timeout: http_response, one_retry))
            == 1
        )

    expected_sizes = [
        (
            row["run_id"],
            row["page_no"],
            row["attempt"],
            len(json.loads(row["body"])["data"]),
        )
        for row in read_input_rows(data_dir, "api_responses")
        if succeeds_without_retry(row)
    ]
    usable = parse_response_log(read_table(spark, data_dir, "api_responses")).dropna(
        subset="data"
    )
    assert collect_sorted_tuples(
        usable.selectExpr(*REQUEST_KEY, "array_size(data)")
    ) == sorted(expected_sizes)


def test_saved_page_source_returns_only_requested_pages(spark, tmp_path):
    (tmp_path / "page-0.json").write_text(json.dumps({"data": [record(1)]}, indent=2))
    (tmp_path / "page-2.json").write_text("<html>")
    for unrequested_file in ("page-9.json", "page-00.json", "notes.json"):
        (tmp_path / unrequested_file).write_text(body(record(9)))
    requests = build_page_requests(RunOptions(batch_size=1, total=3).as_runs(spark, 1))
    log = SavedPageSource(str(tmp_path)).fetch(requests)
    assert collect_sorted_tuples(
        page_outcomes(parse_response_log(log)), "page_no", "outcome", "error"
    ) == [
        (0, "fetched", None),
        (1, "failed", "http_error"),
        (2, "failed", "bad_body"),
    ]
    with pytest.raises(MissingTableError):
        SavedPageSource(str(tmp_path / "elsewhere")).fetch(requests)


def test_landing_caps_records_per_run_and_reports_failures(spark, workspace, caplog):
    runs = [run(1, total=3), run(2), run(3, gender="other")]
    responses = [response(1, 0, "", attempt, status=500) for attempt in (1, 2, 3)]
    responses += [response(1, 1, body(record(1), record(2, zipcode=10115)))] * 2
    responses += [
        response(1, 1, body(record(8)), attempt=2),
        response(3, 0, body(record(9))),
    ]
    responses += [response(1, 5000, body(record(3), record(4)))]
    with caplog.at_level(logging.WARNING):
        landed = land_runs(
            workspace,
            make_dataframe(spark, "fetch_runs", runs),
            make_dataframe(spark, "api_responses", responses),
        )
    assert collect_sorted_tuples(landed, "page_no", "pos", "id", "address.zipcode") == [
        (1, 0, 1, "10115"),
        (1, 1, 2, "10115"),
        (5000, 0, 3, "10115"),
    ]
    assert collect_sorted_tuples(workspace.table("dead_letters").read()) == [
        (1, 0, 3, "http_error")
    ]
    assert collect_sorted_tuples(workspace.table("run_status").read()) == [
        (1, "landed", None, 3),
        (2, "no_data", None, 0),
        (3, "bad_options", "gender", 0),
    ]
    assert "1 pages failed every attempt" in caplog.text
    assert "1 runs failed with no_data" in caplog.text


def test_each_page_is_fully_landed_or_dead_lettered(spark, workspace):
    bodies = [
        '{"data":[{"id":1,"x":1,"x":2},{"id":2,"address":"unknown","email":"e"}]}',
        '{"status":"OK","status":"OK","data":[{"id":3},5]}',
        '{"data":[{"id":4}]},null],"x":[1',
        body(record(5, firstname="x" * 21_000_000)),
        body(record(6), record(7)),
    ]
    responses = make_dataframe(
        spark, "api_responses", [response(1, *page) for page in enumerate(bodies)]
    )
    landed = land_runs(
        workspace, make_dataframe(spark, "fetch_runs", [run(1, total=5)]), responses
    )
    assert collect_sorted_tuples(landed, "page_no", "pos", "id", "email") == [
        (0, 0, 1, None),
        (0, 1, 2, "e"),
        (1, 0, 3, None),
        (1, 1, None, None),
        (4, 0, 6, "orla6@gmail.example"),
    ]
    dead_letters = collect_sorted_tuples(
        workspace.table("dead_letters").read(), "page_no", "error"
    )
    assert dead_letters == [(2, "bad_body"), (3, "bad_body")]


def test_landing_overwrites_previous_output(spark, workspace):
    runs = make_dataframe(spark, "fetch_runs", [run(1)])
    for id in (1, 2):
        land_runs(
            workspace,
            runs,
            make_dataframe(spark, "api_responses", [response(1, 0, body(record(id)))]),
        )
    assert collect_sorted_tuples(workspace.table("landed").read(), "id") == [(2,)]

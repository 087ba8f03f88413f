import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.rows import write_dataset
from veilmart import build_session
from veilmart.functions.sql import EXAMPLE_SETTINGS
from veilmart.operators import skew
from veilmart.storage import Workspace, files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # On small test data, JIT-optimising the generated code takes longer than running it.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def example_settings(monkeypatch):
    """Make queries default to the example dataset's settings."""
    monkeypatch.setenv("VEILMART_PROVIDER", EXAMPLE_SETTINGS.provider)
    monkeypatch.setenv("VEILMART_COUNTRY", EXAMPLE_SETTINGS.country)
    monkeypatch.setenv("VEILMART_AS_OF", EXAMPLE_SETTINGS.as_of.isoformat())


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Force small inputs through the skew-handling code paths for hot keys."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins and partition coalescing to get large-table query plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Simulate a job crash by failing the next write to a table after its files are written.

    With ``halfway``, fail later: after the old files are removed but before the new ones are
    moved into place.
    """
    original_move = files.move

    def inject_failure(table_name, halfway=False):
        def move_or_fail(spark, source, target):
            if (
                f"/_ready/{table_name}/" if halfway else f"/_drafts/{table_name}-"
            ) in source:
                monkeypatch.setattr(files, "move", original_move)
                raise InterruptedError("the job was stopped")
            original_move(spark, source, target)

        monkeypatch.setattr(files, "move", move_or_fail)

    return inject_failure


@pytest.fixture(scope="session")
def example_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the example datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["example", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the example, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")

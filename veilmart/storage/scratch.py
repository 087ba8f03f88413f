"""Intermediate results, kept so that the loss of an executor costs time but no data."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from veilmart.session import configured
from veilmart.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it.

    Only a local session that names none gets a temporary folder, which goes when the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temporary = tempfile.mkdtemp(prefix="veilmart-")
    atexit.register(shutil.rmtree, temporary, ignore_errors=True)
    context.setCheckpointDir(f"file://{temporary}")
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark).rstrip('/')}/veilmart/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Compute rows once into the shared folder and read them from there.

    This cuts the lineage like ``checkpoint()``. As Parquet, the result is also compressed, can be
    read by column, and has a true size, by which later joins choose their strategy. The shuffle
    files that led to it are released at once. The folder is removed at the end of the enclosing
    ``scratch_scope``, or else when the process ends.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, label) as folder, shuffle_cleanup(spark):
        rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have each action of the block release its shuffle files as soon as it ends."""
    return configured(spark, _RELEASE_SHUFFLES, "true")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for the block to fill, which then lasts as long as a materialized result."""
    folder = new_scratch_path(spark, label)
    if scope := _scope.get():
        scope.callback(files.remove, spark, folder)
    try:
        yield folder
    finally:
        files.remove_at_exit(spark, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove everything that the block materializes when the block ends, also if it fails."""
    with ExitStack() as scope, _activate_scope(scope):
        yield


def leaves_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make an operator compute its result at once, and remove its intermediate results."""

    @wraps(operator)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer = _scope.get()
        with scratch_scope():
            result = operator(*args, **kwargs)
            with _activate_scope(outer):
                return materialize(result, operator.__name__.strip("_"))

    return run


@contextmanager
def _activate_scope(scope: ExitStack | None) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows on the executors for a few actions. Lost blocks are computed again."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

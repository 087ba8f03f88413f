"""Setup for Python workers, which have limited memory and may not have this package installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from veilmart.storage import files
from veilmart.storage.scratch import new_scratch_path

# Size limit for Arrow batches sent to Python. Several copies of each batch are held off-heap.
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_sources: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset, and ship this package to the workers."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _distribute_sources(spark)


def _distribute_sources(spark: SparkSession) -> None:
    """Ship the sources via shared storage once per SparkContext, unless imported from a zip."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_sources or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    files.remove_at_exit(spark, path)
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_sources.add(spark.sparkContext)

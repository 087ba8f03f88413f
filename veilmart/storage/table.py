"""A plain Parquet table with all-or-nothing writes and an optional primary key.

Spark's built-in save modes provide neither: a failed overwrite loses the existing rows, and a
failed append can leave a partial write.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veilmart.errors import MissingTableError
from veilmart.storage import files
from veilmart.storage.keys import require_primary_key, find_existing_keys

logger = logging.getLogger(__name__)

# Directories alongside the tables for staged writes, validated writes and replaced files.
DRAFTS = "_drafts"
READY = "_ready"
REPLACED = "_replaced"
_REPLACES = "_replaces"

_created_by_this_process: set[str] = set()


class Table:
    """A Parquet table using write-audit-publish: data is staged, validated, then moved into place.

    Any Parquet reader can read the current data at ``path``. If a job stops while publishing, the
    next access to the table finishes the moves. Concurrent writers are not supported, and a write
    invalidates any DataFrame read before it.

    Replaced files are deleted if this process wrote them, otherwise archived under ``_replaced``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.name = name
        self.path = f"{root}/{name}"
        self.schema = schema
        self.key = list(key)
        self._ready = f"{root}/{READY}/{name}"

    def files(self) -> list[str]:
        """Publish any pending write and return the relative paths of the table's data files."""
        self._publish()
        return files.list_parquet_files(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return bool(self.files())

    def read(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current rows, restricted to ``file_names`` if given."""
        if file_names:
            return self._scan(*[f"{self.path}/{name}" for name in file_names])
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.path}")
        return (
            self._scan(self.path)
            if file_names is None
            else self._scan(self.path).limit(0)
        )

    def create(self, copy_of: str | None = None) -> Table:
        """Create the table if it does not exist, empty or from the Parquet data at ``copy_of``."""
        if not self.exists():
            empty_df = self.spark.range(0, numPartitions=1).select()
            self._write(
                [], self._scan(copy_of) if copy_of else empty_df.to(self.schema)
            )
        return self

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and read them back. A primary key violation aborts the whole write."""

        def validate_key(staged: DataFrame) -> None:
            keys = staged.select(self.key)
            if self.exists():
                keys = keys.unionByName(find_existing_keys(self.read(), keys, self.key))
            require_primary_key(keys, self.key)

        return self.read(self._write([], df, validate_key))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and read it back. A primary key violation aborts the whole write."""
        self._write(
            self.files(), df, partial(require_primary_key, keys=self.key), partition_by
        )
        return self._scan(self.path)

    def swap(self, old_files: Sequence[str], df: DataFrame) -> DataFrame:
        """Write ``df`` in place of any ``old_files``. The caller must ensure its keys are valid."""
        return self.read(self._write(old_files, df))

    def drop(self) -> None:
        """Remove all of the table's data files, if any."""
        for name in self.files():
            self._retire(f"{self.path}/{name}")

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)

    def _write(
        self,
        old_files: Sequence[str],
        df: DataFrame,
        validate_key: Callable[[DataFrame], None] | None = None,
        partition_by: Sequence[str] = (),
    ) -> list[str]:
        self._publish()
        self.schema = self.schema or df.schema.toNullable()
        df = df.select(*self.schema.names).to(self.schema)
        staging_dir = f"{self.root}/{DRAFTS}/{self.name}-{uuid.uuid4().hex}"
        try:
            df.write.partitionBy(*partition_by).parquet(staging_dir)
            if not (new_files := files.list_parquet_files(self.spark, staging_dir)):
                # An empty partitioned write creates no files. Write unpartitioned to keep the schema.
                return self._write(old_files, df.limit(0))
            if self.key and validate_key:
                validate_key(self._scan(staging_dir))
            _created_by_this_process.update(f"{self.path}/{name}" for name in new_files)
            if not files.path_exists(self.spark, self.path):
                files.move(self.spark, staging_dir, self.path)
                return new_files
            files.write_bytes(
                self.spark, f"{staging_dir}/{_REPLACES}", "\n".join(old_files).encode()
            )
            files.move(self.spark, staging_dir, self._ready)
            _created_by_this_process.add(self._ready)
        finally:
            files.remove(self.spark, staging_dir)
        self._publish()
        return new_files

    def _publish(self) -> None:
        """Move a validated write into the table. Safe to retry after a partial publish."""
        if not files.path_exists(self.spark, self._ready):
            return
        if files.path_exists(self.spark, f"{self._ready}/{_REPLACES}"):
            old_files = files.read_text(
                self.spark, f"{self._ready}/{_REPLACES}"
            ).splitlines()
            for name in set(old_files).intersection(
                files.list_parquet_files(self.spark, self.path)
            ):
                self._retire(f"{self.path}/{name}")
        for name in files.list_parquet_files(self.spark, self._ready):
            files.move(self.spark, f"{self._ready}/{name}", f"{self.path}/{name}")
        self._retire(self._ready)

    def _retire(self, path: str) -> None:
        if path in _created_by_this_process:
            files.remove(self.spark, path)
            _created_by_this_process.remove(path)
        else:
            archive_name = f"{uuid.uuid4().hex[:8]}-{path.rpartition('/')[2]}"
            files.move(
                self.spark, path, f"{self.root}/{REPLACED}/{self.name}/{archive_name}"
            )
            logger.debug("%s is from an earlier run and was set aside", path)

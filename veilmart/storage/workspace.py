"""The directory where a job persists its tables across restarts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from veilmart.storage import files
from veilmart.storage.scratch import scratch_folder
from veilmart.storage.table import DRAFTS, REPLACED, Table

logger = logging.getLogger(__name__)


class Workspace:
    """Named tables under one root directory. Jobs that use the same root share their tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """Create an empty workspace in the cluster's shared directory, deleted on process exit."""
        with scratch_folder(spark, label) as root:
            files.make_folder(spark, root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType | None = None, key: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.root, name, schema, key)

    def leftovers(self) -> list[str]:
        """List orphaned directories of replaced or partially written files from earlier runs."""
        return [
            self.path(f"{subdir}/{name}")
            for subdir in (DRAFTS, REPLACED)
            for name in files.list_entry_names(self.spark, self.path(subdir))
        ]

    def warn_of_leftovers(self) -> None:
        """Warn about orphaned directories, which may still contain rows deleted from the tables."""
        for orphaned_dir in self.leftovers():
            logger.warning(
                "files of earlier runs are left in %s; please delete it", orphaned_dir
            )

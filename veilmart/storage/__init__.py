"""Storage for job tables and intermediate results."""

from veilmart.storage.scratch import (
    cached,
    leaves_only_result,
    materialize,
    scratch_scope,
)
from veilmart.storage.table import Table
from veilmart.storage.workspace import Workspace

__all__ = [
    "Table",
    "Workspace",
    "cached",
    "leaves_only_result",
    "materialize",
    "scratch_scope",
]

"""Reapply masking to stored rows that contain unmasked values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from veilmart.functions.masks import (
    build_constant_masks,
    build_mask_checks,
    masked_zipcode,
)
from veilmart.load.persons import persons_table
from veilmart.operators.reshape import matching_labels
from veilmart.storage import Workspace, materialize
from veilmart.storage.changes import put


def reapply_masking(persons: DataFrame) -> DataFrame:
    """Return all persons fully masked, with ``repaired`` listing the columns that were fixed."""
    checks = build_mask_checks()
    zipcode = col("masked_zipcode")
    repaired_cols = matching_labels(
        {name: ~is_masked for name, is_masked in checks.items()}
    )
    remasked_zipcode = when(checks["masked_zipcode"], zipcode).otherwise(
        masked_zipcode(zipcode)
    )
    masks = build_constant_masks() | {"masked_zipcode": remasked_zipcode}
    return persons.withColumns({"repaired": repaired_cols, **masks})


def repair_table(workspace: Workspace) -> DataFrame:
    """Remask stored persons where needed, and return those rows with their ``repaired`` columns."""
    table = persons_table(workspace)
    repaired_persons = reapply_masking(table.read()).filter(array_size("repaired") > 0)
    repaired_persons = materialize(repaired_persons, "repaired")
    put(table, repaired_persons)
    workspace.warn_of_leftovers()
    return repaired_persons

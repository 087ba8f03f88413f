"""Reset a workspace so that the same IDs can be reloaded."""

from veilmart.load.persons import persons_table
from veilmart.models.views import drop_models, view_definitions_table
from veilmart.plans.accumulate import run_log
from veilmart.storage import Workspace


def clean(workspace: Workspace) -> list[str]:
    """Drop the persons table, its run log and its dependent views.

    The current landing data and anything not created by a job are preserved. Files written by this
    process are deleted. Files from earlier runs are only moved aside, and the directories that
    contain them are returned for their owner to delete.
    """
    for table in (
        persons_table(workspace),
        run_log(workspace),
        view_definitions_table(workspace),
    ):
        table.drop()
    drop_models(workspace.spark)
    return workspace.leftovers()

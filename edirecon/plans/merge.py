"""Taking the messages of branch stores into the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.operators.registry import ADDED, HELD_ID, HELD_NUMBER, REGISTRY_COLUMNS, merge_states
from edirecon.plans.warehouse import Warehouse


def merge_branch(warehouse: Warehouse, branch: DataFrame, registry: DataFrame) -> DataFrame:
    """Publish a new ``registry`` with the branch messages that are safe to add; each branch message and its state.

    Messages that would lead responses or reports to another document go to ``held_messages``. The new
    registry is published last, so a stop before that leaves the old one in force, and merging again
    over the new one adds nothing.
    """
    warehouse.publish("branch_states", merge_states(branch, registry))
    states = warehouse.current("branch_states")
    warehouse.publish("held_messages", states.where(F.col("state").isin(HELD_ID, HELD_NUMBER)))
    added = states.where(F.col("state") == ADDED).select(*REGISTRY_COLUMNS)
    warehouse.publish("registry", registry.select(*REGISTRY_COLUMNS).unionByName(added))
    return states

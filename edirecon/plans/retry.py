"""Order responses whose document was unknown, tried again once the registry has grown.

They stay pending (they are not in the ledger), and the keys they wait for are kept as a table. That table is
joined with the new registry rows only, so a file is read again when it can match
and not before. A file now matched gets its action and enters the ledger; a file
still unmatched records one more error row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.operators.landed import VERSION_KEY
from edirecon.plans.jobs import JobInputs, OrderResponseJob


def retry_after_registry_growth(job: OrderResponseJob, inputs: JobInputs, earlier_registry: DataFrame) -> DataFrame:
    """Run with ``earlier_registry``, then retry with the rows that ``inputs.registry`` has beyond it; compare outcomes.

    One row per file version unmatched in the first run: its outcome in both
    runs and the document found by the second.
    """
    first = job.run(replace(inputs, registry=earlier_registry))
    second = job.retry_unmatched(inputs, inputs.registry.exceptAll(earlier_registry))
    unmatched = first.outcomes.where(F.col("outcome") == C.DOC_NOT_FOUND).select(
        *VERSION_KEY, F.col("outcome").alias("outcome_run1"))
    retried = second.outcomes.select(*VERSION_KEY, F.col("outcome").alias("outcome_run2"), "doc_id")
    return unmatched.join(retried, VERSION_KEY, "left").select(
        *VERSION_KEY, "outcome_run1", "outcome_run2", "doc_id")

"""Files that may be removed after a run commits, and the ledger rows a run adds.

Nothing is deleted here. Handled inputs and acknowledged outbound files are
listed as data; a separate housekeeping step may move them once the run that
listed them has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon import config as C
from edirecon.operators.landed import VERSION_KEY, handled_keys

HANDLED_INPUT = "handled_input"
ACKNOWLEDGED_OUTBOUND = "acknowledged_outbound"


def files_to_retire(order_routes: DataFrame, report_routes: DataFrame) -> DataFrame:
    """Handled input paths of both jobs and outbound files acknowledged by reports."""
    handled = (order_routes.where(F.col("error_code").isNull()).select("path")
               .unionByName(report_routes.where(F.col("error_code").isNull()).select("path"))
               .withColumn("reason", F.lit(HANDLED_INPUT)))
    outbound = (report_routes.where((F.col("outcome") == C.UPDATED) & F.col("message_filename").isNotNull())
                .select(F.col("message_filename").alias("path"), F.lit(ACKNOWLEDGED_OUTBOUND).alias("reason")))
    return handled.unionByName(outbound).distinct()


def ledger_rows(order_routes: DataFrame, report_routes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending versions handled without error: the rows one full run adds to the ledger."""
    handled = (order_routes.where(F.col("error_code").isNull())
               .select(*VERSION_KEY, F.lit(C.ORDER_RESPONSES).alias("job"))
               .unionByName(report_routes.where(F.col("error_code").isNull())
                            .select(*VERSION_KEY, F.lit(C.STATUS_REPORTS).alias("job"))))
    return handled.join(handled_keys(ledger), VERSION_KEY, "left_anti")

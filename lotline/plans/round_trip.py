"""The review round trip: store a batch of decisions, then rebuild.

A stored decision takes effect only on the next rebuild, which reads every
decision from the durable store; the decision store itself is only appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotline.plans.flow import FlowInputs
from lotline.plans.warehouse import build_warehouse
from lotline.sources.decisions import DecisionStore
from lotline.sources.store import Run, TableStore


def apply_review_batch(
    inputs: FlowInputs,
    decisions: DecisionStore,
    warehouse: TableStore,
    batch: DataFrame,
    batch_id: str,
) -> Run:
    """Append ``batch`` to the decision store and rebuild every output from it."""
    decisions.append(batch, batch_id)
    return build_warehouse(inputs, warehouse, reviews=decisions.read())

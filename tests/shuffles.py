"""Test helpers for reading shuffle metrics from executed physical plans."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from ticketmill.session import ScratchDirectory


class ShuffleStats(NamedTuple):
    columns: str
    rows: int


def execute_and_get_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return the nodes of its final physical plan."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def capture_saved_table_plans(monkeypatch) -> list:
    """Patch ``ScratchDirectory.save`` to append each saved table's plan nodes to the returned list."""
    plan_nodes = []
    original_save = ScratchDirectory.save

    def spy_save(scratch, df):
        plan_nodes.extend(execute_and_get_plan_nodes(df.select("*")))
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchDirectory, "save", spy_save)
    return plan_nodes


def get_shuffle_stats(plan_nodes: list) -> list[ShuffleStats]:
    """Return the schema DDL and number of rows written for each shuffle in ``plan_nodes``."""
    return [
        ShuffleStats(
            node.schema().toDDL(), node.metrics().apply("shuffleRecordsWritten").value()
        )
        for node in plan_nodes
        if node.nodeName() == "Exchange"
    ]


def _walk_plan(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        yield node
        children = node.children()
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index))

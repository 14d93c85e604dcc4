"""Scalability tests for scan pruning, shuffle volume and data skew handling."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct

from tests.builders import make_dataframe, ticket
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    read_reference_sql,
    collect_sorted_tuples,
)
from tests.example_month import TICKETS
from tests.shuffles import (
    execute_and_get_plan_nodes,
    get_shuffle_stats,
    capture_saved_table_plans,
)
from ticketmill.jobs.load import load_report_rows
from ticketmill.models import triage
from ticketmill.operators import bursts, charts, graphs, joins
from ticketmill.operators.requests import Request
from ticketmill.plans import dashboard, ingest, steps
from ticketmill.plans.catalog import discover_queries
from ticketmill.session import ScratchDirectory, materialize
from ticketmill.sources.tables import read_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_output_rows(node) -> int:
    """Return the largest output row count of any node in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return max_output_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return max_output_rows(node.plan())
    row_metric = node.metrics().get("numOutputRows")
    children = node.children()
    child_counts = [
        max_output_rows(children.apply(index)) for index in range(children.size())
    ]
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_counts]
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session with broadcast joins disabled to simulate large tables."""
    monkeypatch.setattr(joins, "LOOKUP_LIMIT_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "upload_inventory",
        "grid_incident_rows",
        "ingest_sheet_grids",
        "incident_fact",
        "unmapped_departments",
        "dashboard_payload",
        "period_comparison",
        "recurring_incidents",
        "related_incident_clusters",
    ],
)
def test_query_matches_reference_sql_without_broadcast(as_if_large, awkward_dir, name):
    assert_matches_sql(
        discover_queries()[name](as_if_large, awkward_dir),
        read_reference_sql(name),
        awkward_dir,
    )


def test_skewed_join_distributes_hot_key_and_preserves_rows(as_if_large):
    as_if_large.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = as_if_large.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    summary_df = materialize(skewed_df.groupBy("key").count().filter("key != 2"))
    joined_df = joins.join_summary(
        skewed_df, summary_df, ["key"], count="count", spread_by="id", how="left"
    )

    assert_same_rows(
        collect_sorted_tuples(joined_df),
        collect_sorted_tuples(skewed_df.join(summary_df, "key", "left")),
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("count").alias("rows")
    )
    assert max(collect_sorted_tuples(partition_sizes_df, "rows")) < (4_000,)


def raised_rows(spark, num_rows, element_expr, minute_expr):
    """Generate tickets whose element and minute offset into 2022 are SQL expressions of ``id``."""
    created_expr = (
        f"TIMESTAMP '2022-01-01' + make_dt_interval(0, 0, int({minute_expr}))"
    )
    return spark.range(num_rows).selectExpr(
        "string(id) AS incident_code",
        "'A' AS customer_company_group",
        f"string({element_expr}) AS inc_element",
        f"date_format({created_expr}, 'dd/MM/yyyy HH:mm') AS creation_tstamp",
        *(f"1 AS {name}" for name in ("modified_at", "file_path", "row_no")),
    )


def test_unskewed_tickets_are_shuffled_once_by_code_and_once_by_fault(
    as_if_large, monkeypatch
):
    saved_plans = capture_saved_table_plans(monkeypatch)
    recurring_df = bursts.recurring_incidents(
        raised_rows(as_if_large, 5_000, "id % 50", "id")
    )
    shuffle_row_counts = [
        shuffle.rows
        for shuffle in get_shuffle_stats(
            saved_plans + execute_and_get_plan_nodes(recurring_df)
        )
    ]
    assert recurring_df.count() == 4_950
    assert [count for count in shuffle_row_counts if count > 2_500] == [5_000, 5_000]


def test_ticket_burst_is_aggregated_by_minute_before_timeline_shuffle(
    as_if_large, monkeypatch
):
    burst_size, minutes_per_day = 45_000, 24 * 60
    # Three isolated tickets (the first in an earlier time block) and a two-minute burst on day five.
    minute_expr = f"CASE id WHEN 0 THEN 0 WHEN 1 THEN 3 WHEN 2 THEN 6 ELSE 4 END * {minutes_per_day}"
    raised_df = raised_rows(
        as_if_large,
        burst_size + 3,
        "1",
        f"{minute_expr} + {17 * minutes_per_day} + id % 2",
    )
    saved_plans = capture_saved_table_plans(monkeypatch)
    recurring_df = bursts.recurring_incidents(raised_df)
    assert collect_sorted_tuples(
        recurring_df.groupBy("forerunners", "minutes_since_last").count()
    ) == [
        (1, 3 * minutes_per_day + 1, 1),
        (2, minutes_per_day - 1, burst_size // 2),
        (2 + burst_size // 2, 1, burst_size // 2),
        (2 + burst_size, 2 * minutes_per_day - 1, 1),
    ]
    assert [
        n for columns, n in get_shuffle_stats(saved_plans) if "block" in columns
    ] == [6]


def test_recurrence_deduplicates_by_code_before_dropping_incomplete_rows(as_if_large):
    def make_raised_ticket(code, time_of_day, **cells):
        defaults = {
            "inc_element": "APP",
            "creation_tstamp": f"31/12/1969 {time_of_day}",
        }
        return ticket(code, "raised", **defaults | cells)

    rows = [
        make_raised_ticket("first", "8:00"),
        make_raised_ticket("first", "8:00"),
        make_raised_ticket("twin", "8:00"),
        make_raised_ticket(None, "8:01"),
    ]
    rows += [
        make_raised_ticket("withdrawn", "8:02"),
        make_raised_ticket("withdrawn", "8:02", row_no=2, inc_element=None),
    ]
    rows += [
        make_raised_ticket("nobody's", "8:03", customer_company_group=None),
        make_raised_ticket("untimed", "25:00"),
    ]
    recurring_df = bursts.recurring_incidents(
        make_dataframe(as_if_large, [*rows, make_raised_ticket("", "8:09")])
    )
    assert collect_sorted_tuples(recurring_df) == [
        ("", "A", "APP", datetime(1969, 12, 31, 8, 9), 2, 9)
    ]


def test_lookup_is_broadcast_only_when_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for size, is_broadcast in ((1_000, True), (10**9, False)):
        joined_df = session.range(10**12).join(
            joins.prepare_lookup(session.range(size)), "id"
        )
        assert ("BroadcastExchange" in get_executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(("groups", "is_broadcast"), [(2, True), (2_000, False)])
def test_request_broadcast_depends_on_exploded_size(
    spark, awkward_dir, groups, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    requests_df = session.range(100).selectExpr(
        "id AS request_id",
        *(f"'2022-01-01' AS {bound}_date" for bound in ("start", "end")),
        f"CAST(sequence(1, {groups}) AS array<string>) AS customer_group",
        "'day' AS granularity",
    )
    requests_df = materialize(requests_df)
    totals_df = charts.raised_totals(
        read_table(session, awkward_dir, "stored_raised"), requests_df
    )
    assert joins.is_small_lookup(requests_df)
    assert (
        bool(
            re.search(
                "BroadcastHashJoin.*requested_group", get_executed_plan(totals_df)
            )
        )
        == is_broadcast
    )


def test_sla_scoring_avoids_shuffle_and_parses_timestamps_once(spark, awkward_dir):
    plan = get_executed_plan(steps.sla_met(spark, awkward_dir))
    assert "Exchange" not in plan and "incident_description" not in plan
    assert plan.count("regexp_replace(creation_tstamp") <= plan.count("FileScan")


def test_duplicate_codes_are_dropped_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(steps.upsert_incidents(spark, awkward_dir))
    assert re.search(
        r"hashpartitioning\(incident_code.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_saved_requests_share_two_incident_scans(spark, awkward_dir):
    plan = get_executed_plan(dashboard.dashboard_payload(spark, awkward_dir))
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*month_year_(?:opened|closed)", plan))
        == 2
    )


def test_single_request_prunes_partitions_and_pushes_down_group_filter(
    spark, departments, warehouse
):
    load_report_rows(make_dataframe(spark, TICKETS), departments, warehouse)
    request = Request("2022-01-01", "2022-01-01", ["A", "B"])
    plan = get_executed_plan(
        charts.breakdown_totals(warehouse.incidents.read(), request, charts.DEPARTMENT)
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_year_opened#\d+ >= 2022-01-01", plan
    )
    assert "In(customer_company_group, [A,B])" in plan


def test_predicate_pushdown_applies_to_pending_changes(
    spark, sample_dir, departments, warehouse
):
    warehouse.incidents.adopt(f"{sample_dir}/stored_incidents.parquet")
    for _ in range(2):
        load_report_rows(make_dataframe(spark, TICKETS), departments, warehouse)
    plan = get_executed_plan(warehouse.incidents.read().filter("inc_type = 'Red'"))
    assert plan.count("EqualTo(inc_type,Red)") == 3 and "Window" not in plan


def test_month_filter_is_pushed_down_to_every_scan(
    spark, sample_dir, departments, warehouse
):
    warehouse.incidents.adopt(f"{sample_dir}/stored_incidents.parquet")
    load_report_rows(make_dataframe(spark, TICKETS), departments, warehouse)
    plan = get_executed_plan(
        warehouse.incidents.read().filter("month_year_opened = DATE '2021-05-01'")
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 3 and all("2021-05-01" in scan for scan in scans)


def test_children_of_skewed_parent_are_distributed_across_partitions(
    as_if_large, monkeypatch
):
    as_if_large.conf.set("spark.sql.shuffle.partitions", "16")
    max_partition_sizes = []
    original_join_salted = graphs.join_salted

    def spy_join_salted(*args, **kwargs):
        joined_df = original_join_salted(*args, **kwargs)
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count(struct("*")).alias("rows")
        )
        max_partition_sizes.extend(
            collect_sorted_tuples(partition_sizes_df, "rows")[-1:]
        )
        return joined_df

    monkeypatch.setattr(graphs, "join_salted", spy_join_salted)
    nodes_df = as_if_large.range(1, 30_000)
    edges_df = nodes_df.selectExpr("id AS node", "IF(id % 3 = 0, 0, -id) AS parent")
    assert graphs.find_chain_roots(edges_df).filter("root = 0").count() == 9_999
    assert max(max_partition_sizes) < (6_000,)


def test_routing_avoids_ticket_team_cross_join(spark):
    num_tickets, num_teams = 3_000, 60
    tickets_df = spark.range(2 * num_tickets).selectExpr(
        "string(id) AS incident_code",
        f"make_timestamp_ntz(2022 + id div {num_tickets}, 6, 1, 0, 0, 0) AS modified_at",
        *(f"1 AS {name}" for name in ("file_path", "row_no")),
        *(
            f"'no hay red' AS {name}"
            for name in ("incident_description", "inc_category")
        ),
        *(
            f"string(id % {num_teams}) AS {name}"
            for name in ("client_loc", "support_group")
        ),
    )
    result_df = triage.suggest_teams(tickets_df, datetime(2023, 1, 1))
    assert (
        sum(team == suggested[0] for _, team, suggested in result_df.collect())
        == num_tickets
    )
    assert (
        num_tickets
        <= max_output_rows(result_df._jdf.queryExecution().executedPlan())
        < num_tickets * num_teams / 4
    )


def test_validation_decodes_each_file_once(spark, awkward_dir):
    assert (
        get_executed_plan(ingest.workbook_validation(spark, awkward_dir)).count(
            "MapInArrow"
        )
        == 1
    )


def test_scratch_directory_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchDirectory(spark)

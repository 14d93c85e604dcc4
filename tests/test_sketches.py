"""Test sketch estimates against exact counts."""

from pyspark.sql.functions import expr

from tests.comparison import connect_duckdb, collect_sorted_tuples
from ticketmill.operators import sketches
from ticketmill.plans import patterns, shared_sql


def assert_distinct_counts(estimates, exact):
    assert {row[:3] for row in estimates} == {row[:3] for row in exact}
    exact_by_group = {row[:2]: row[3:] for row in exact}
    for row in estimates:
        for estimate, exact_count in zip(row[3:], exact_by_group[row[:2]]):
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 5) if exact_count else 0
            )


def assert_frequent_elements(estimates, counts):
    total = sum(counts.values())
    reported = {element for element, _, _ in estimates}
    assert reported >= {
        element for element, count in counts.items() if count >= 0.005 * total
    }
    for element, estimate, total_rows in estimates:
        assert total_rows == total
        assert counts[element] >= 0.004 * total
        assert abs(estimate - counts[element]) <= 0.001 * total


def test_distinct_counts_on_sheet_data(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        exact = connection.sql(
            f"""SELECT grouping(customer_company_group) = 1, customer_company_group, count(*),
                count(DISTINCT incident_code), count(DISTINCT inc_element)
            FROM {shared_sql.REPORT_ROWS} GROUP BY ROLLUP (customer_company_group)"""
        ).fetchall()
    assert_distinct_counts(
        collect_sorted_tuples(patterns.distinct_incidents_approx(spark, data_dir)),
        exact,
    )


def test_distinct_counts_with_high_cardinality_and_nulls(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id < 400000, 'big', NULL) AS customer_company_group",
        "string(id % 300000) AS incident_code",
        "IF(id < 400000, '', NULL) AS inc_element",
    )
    exact = [
        (False, "big", 400_000, 300_000, 1),
        (False, None, 200_000, 200_000, 0),
        (True, None, 600_000, 300_000, 1),
    ]
    assert_distinct_counts(
        collect_sorted_tuples(sketches.estimate_distinct_counts(df)), exact
    )


def test_frequent_elements_on_sheet_data(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        counts = connection.sql(
            "SELECT inc_element, count(*) FROM raised_sheet"
            " WHERE inc_element IS NOT NULL GROUP BY 1"
        ).fetchall()
    assert_frequent_elements(
        collect_sorted_tuples(patterns.frequent_elements_approx(spark, data_dir)),
        dict(counts),
    )


def test_frequent_elements_when_cardinality_exceeds_sketch_capacity(spark):
    element_expr = """CASE WHEN id % 200 = 0 THEN 'on the limit' WHEN id % 260 = 1 THEN 'just too rare'
        WHEN id % 3 = 2 THEN 'dominant' ELSE string(id) END"""
    df = spark.range(0, 1_000_000, 1, 12).select(
        expr(element_expr).alias("inc_element")
    )
    counts = dict(
        collect_sorted_tuples(df.groupBy("inc_element").count().filter("count > 1"))
    )
    counts |= dict.fromkeys(range(1_000_000 - sum(counts.values())), 1)
    assert_frequent_elements(
        collect_sorted_tuples(sketches.find_frequent_elements(df)), counts
    )

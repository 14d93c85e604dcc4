"""Temporal pattern detection: spikes, recurring faults, ticket storms and outages.

The data can be heavily skewed: one customer or application may account for a third of all tickets.
To avoid oversized window partitions, tickets are pre-aggregated by day, slot or minute, and
minute-level series are partitioned into time blocks. The rows a skewed key sends to one task are
therefore bounded by the time range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
    xxhash64,
)

from ticketmill.functions import named
from ticketmill.functions.measures import default_zero, sums
from ticketmill.functions.times import (
    to_epoch_minutes,
    parse_timestamp,
    from_epoch_minutes,
)
from ticketmill.operators.frames import union_all, with_non_null_column
from ticketmill.operators.joins import join_summary
from ticketmill.operators.precedence import get_latest_tickets
from ticketmill.policy import CRITICAL
from ticketmill.schemas import GROUP
from ticketmill.session import materialize

_FAULT_KEY = (GROUP, "inc_element")
_BLOCK_MINUTES = 28 * 24 * 60
# Skew detection: hash buckets per task, and the threshold as a fraction of average rows per task.
_BUCKETS_PER_TASK = 16
_SKEW_FRACTION = 1 / 4


def detect_raised_spikes(
    raised: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Return days when a group's count is over ``z_threshold`` standard deviations above baseline.

    The baseline is the preceding ``baseline_days``, with missing days counted as 0. The comparison
    is squared and division-free, so rounding never flags a day exactly on the threshold.
    """
    group_window = Window.partitionBy(GROUP).orderBy("day_no")
    count = col("total_raised").cast("decimal(15,0)")

    def sum_over_baseline(value: Column) -> Column:
        """Sum the baseline by subtracting two running sums, which is cheaper than a sliding frame."""
        sum_before_today, sum_before_baseline = (
            default_zero(
                F.sum(value).over(
                    group_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, baseline_days + 1)
        )
        return sum_before_today - sum_before_baseline

    total = col("total").cast("decimal(18,0)")
    scaled_deviation = count * baseline_days - total
    scaled_variance = col("squares") * baseline_days - total * total
    return (
        raised.withColumn("day_no", unix_date("clean_date"))
        .withColumns(
            {
                "history": col("day_no") - F.min("day_no").over(group_window),
                "total": sum_over_baseline(col("total_raised")),
                "squares": sum_over_baseline(count * count),
            }
        )
        .filter(
            (col("history") >= baseline_days) & (col("total_raised") >= min_incidents)
        )
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            GROUP,
            "clean_date",
            "total_raised",
            (col("total") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        )
    )


def recurring_incidents(raised_rows: DataFrame, lookback_hours: int = 168) -> DataFrame:
    """Return tickets with a prior ticket for the same customer and element within ``lookback_hours``.

    Prior tickets are counted with running sums, avoiding a self-join. Each time block includes the
    lookback period from the previous block, so blocks are independent. The window normally has one
    row per ticket; skewed blocks are pre-aggregated by minute and joined back to their tickets.
    """
    lookback_minutes = lookback_hours * 60
    block_minutes = max(_BLOCK_MINUTES, lookback_minutes)
    key_cols = [*_FAULT_KEY, "minute"]
    tickets = materialize(
        _get_fault_tickets(raised_rows).select("incident_code", *key_cols)
    )
    minute = col("minute")
    code = col("incident_code")
    source_block = floor(minute / block_minutes)
    target_blocks = sequence(
        source_block, floor((minute + lookback_minutes) / block_minutes)
    )
    block_window = Window.partitionBy(*_FAULT_KEY, "block").orderBy("minute")

    def aggregate_until(minutes_ago: int, measure: Column) -> Column:
        return measure.over(
            block_window.rangeBetween(Window.unboundedPreceding, -minutes_ago)
        )

    prior_count, expired_count = (
        default_zero(aggregate_until(offset, F.sum("count")))
        for offset in (1, lookback_minutes + 1)
    )
    non_skewed_df, skewed_df = _split_skewed_keys(
        tickets, [*_FAULT_KEY, source_block], more_than=block_minutes
    )
    is_recurring = col("forerunners") > 0
    windowed_df = materialize(
        union_all(
            non_skewed_df.withColumn("count", lit(1)),
            skewed_df.groupBy(*key_cols).count(),
        )
        .withColumn("block", explode(target_blocks))
        .withColumns(
            {
                "forerunners": prior_count - expired_count,
                "minutes_since_last": minute - aggregate_until(1, F.max(minute)),
            }
        )
        # Keep multi-ticket minutes even without prior tickets, so the join can split skewed keys.
        .filter((col("block") == source_block) & (is_recurring | (col("count") > 1)))
    )
    minute_stats = windowed_df.filter(code.isNull()).drop("incident_code")
    joined_df = join_summary(
        skewed_df, minute_stats, key_cols, count="count", spread_by="incident_code"
    )
    recurring_df = union_all(windowed_df.filter(code.isNotNull()), joined_df).filter(
        is_recurring
    )
    creation_tstamp = from_epoch_minutes(minute).alias("creation_tstamp")
    return recurring_df.select(
        code, *_FAULT_KEY, creation_tstamp, "forerunners", "minutes_since_last"
    )


def incident_storms(
    raised_rows: DataFrame, gap_minutes: int = 30, min_incidents: int = 3
) -> DataFrame:
    """Sessionize tickets per customer and element into storms with gaps of at most ``gap_minutes``.

    Tickets in the same gap-sized time slot always belong to the same session, so they are
    pre-aggregated by slot and only the slots (at most 48 per day by default) are merged.
    """
    slots = (
        _get_fault_tickets(raised_rows)
        .groupBy(*_FAULT_KEY, floor(col("minute") / (gap_minutes + 1)))
        .agg(
            F.min("minute").alias("start"),
            F.max("minute").alias("end"),
            F.count("*").alias("incidents"),
            count_if(col("priority") == CRITICAL.name).alias("critical_incidents"),
            F.min(struct("minute", "incident_code")).alias("first"),
        )
    )
    measures = {
        "storm_start": from_epoch_minutes(F.min("start")),
        "storm_end": from_epoch_minutes(F.max("end")),
        "incidents": F.sum("incidents"),
        "critical_incidents": F.sum("critical_incidents"),
        "first_code": F.min("first")["incident_code"],
    }
    return _merge_adjacent_intervals(slots, _FAULT_KEY, gap_minutes, measures).filter(
        col("incidents") >= min_incidents
    )


def critical_downtime(incidents: DataFrame) -> DataFrame:
    """Merge each customer group's overlapping or adjacent critical incidents into outages.

    Intervals are split at block boundaries and merged within each block using a sweep line. Only
    merged intervals that touch a boundary (at most two per block) are then merged across blocks.
    """
    block_start = col("block") * _BLOCK_MINUTES
    block_end = block_start + _BLOCK_MINUTES
    start, end = col("start"), col("end")
    blocks = sequence(floor(start / _BLOCK_MINUTES), floor((end - 1) / _BLOCK_MINUTES))
    clipped_intervals = (
        incidents.filter((col("priority") == CRITICAL.name) & col(GROUP).isNotNull())
        .filter(col("resolution_tstamp") > col("creation_tstamp"))
        .select(
            GROUP,
            to_epoch_minutes("creation_tstamp").alias("start"),
            to_epoch_minutes("resolution_tstamp").alias("end"),
        )
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "is_new": (start >= block_start).cast("int"),
                "start": greatest(start, block_start),
                "end": least(end, block_end),
            }
        )
    )
    block_window = Window.partitionBy(GROUP, "block").orderBy("minute")
    merged_intervals = (
        clipped_intervals.selectExpr(
            GROUP,
            "block",
            "stack(2, start, 1, is_new, end, -1, 0) AS (minute, step, incidents)",
        )
        .groupBy(GROUP, "block", "minute")
        .agg(*sums("step", "incidents"))
        .withColumn("open", F.sum("step").over(block_window))
        .withColumn("stretch", count_if(col("open") == col("step")).over(block_window))
        .groupBy(GROUP, "block", "stretch")
        .agg(
            F.min("minute").alias("start"),
            F.max("minute").alias("end"),
            F.sum("incidents").alias("incidents"),
            F.max("open").alias("peak_open"),
        )
        .withColumn("alone", when((start > block_start) & (end < block_end), start))
    )
    measures = {
        "outage_start": from_epoch_minutes(F.min("start")),
        "outage_end": from_epoch_minutes(F.max("end")),
        "outage_minutes": F.max("end") - F.min("start"),
        "incidents": F.sum("incidents"),
        "peak_open": F.max("peak_open"),
    }
    return _merge_adjacent_intervals(
        merged_intervals, (GROUP, "alone"), 0, measures
    ).drop("alone")


def _get_fault_tickets(raised_rows: DataFrame) -> DataFrame:
    """Return the latest ticket records with a non-null customer, element and creation ``minute``."""
    tickets = get_latest_tickets(raised_rows).dropna(subset=list(_FAULT_KEY))
    parsed_df = with_non_null_column(
        tickets, "creation_tstamp", parse_timestamp("creation_tstamp")
    )
    return parsed_df.withColumn("minute", to_epoch_minutes("creation_tstamp"))


def _split_skewed_keys(
    tickets: DataFrame, key_cols: list[Column | str], more_than: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialized tickets into those with non-skewed keys and those with possibly skewed keys.

    Rows are counted per hash bucket of ``key_cols``. Only the skewed buckets are broadcast, and
    there are fewer than ``1 / _SKEW_FRACTION`` of them per task, regardless of the ticket count.
    """
    num_partitions = int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(more_than, tickets.count() / num_partitions * _SKEW_FRACTION)
    bucketed_df = tickets.withColumn(
        "bucket", pmod(xxhash64(*key_cols), lit(num_partitions * _BUCKETS_PER_TASK))
    )
    skewed_buckets = materialize(
        bucketed_df.groupBy("bucket").count().filter(col("count") > skew_threshold)
    )
    non_skewed_df, skewed_df = (
        bucketed_df.join(broadcast(skewed_buckets), "bucket", how)
        for how in ("anti", "semi")
    )
    return non_skewed_df.drop("bucket"), skewed_df.drop("bucket")


def _merge_adjacent_intervals(
    intervals: DataFrame,
    key_cols: tuple[str, ...],
    max_gap: int,
    measures: dict[str, Column],
) -> DataFrame:
    """Merge and aggregate disjoint (``start``, ``end``) intervals at most ``max_gap`` apart."""
    key_window = Window.partitionBy(*key_cols).orderBy("start")
    return (
        intervals.withColumn(
            "breaks", col("start") - lag("end").over(key_window) > max_gap
        )
        .withColumn("run", count_if("breaks").over(key_window))
        .groupBy(*key_cols, "run")
        .agg(*named(measures))
        .drop("run")
    )

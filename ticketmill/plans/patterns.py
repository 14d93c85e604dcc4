"""Problem-management queries that detect outages and underlying faults across tickets."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import bursts, links, sketches
from ticketmill.plans.inputs import stored_incidents, stored_raised
from ticketmill.policy import CLOSED, RAISED
from ticketmill.sources.tables import read_report_rows


def raised_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in raised incidents against each customer group's previous four weeks."""
    return bursts.detect_raised_spikes(stored_raised(spark, data_dir))


def recurring_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that recur on the same customer's application or device within a week."""
    return bursts.recurring_incidents(read_report_rows(spark, data_dir, RAISED))


def incident_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticket bursts on one application or device, which suggest a single major incident."""
    return bursts.incident_storms(read_report_rows(spark, data_dir, RAISED))


def critical_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping critical incidents into outage intervals per customer group."""
    return bursts.critical_downtime(stored_incidents(spark, data_dir))


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root incident for each ticket closed as a duplicate."""
    return links.find_duplicate_chain_roots(read_report_rows(spark, data_dir, CLOSED))


def related_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets that reference each other, directly or indirectly, into clusters."""
    return links.related_incident_clusters(read_report_rows(spark, data_dir))


def distinct_incidents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket and element counts, per customer group and overall."""
    return sketches.estimate_distinct_counts(read_report_rows(spark, data_dir))


def frequent_elements_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the applications and devices that appear in at least 0.5% of raised tickets."""
    return sketches.find_frequent_elements(read_report_rows(spark, data_dir, RAISED))

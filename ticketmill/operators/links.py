"""Link tickets using the incident codes referenced in their free-text fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from ticketmill.operators.graphs import find_chain_roots, connected_components
from ticketmill.operators.joins import join_summary
from ticketmill.operators.precedence import get_latest_tickets
from ticketmill.session import materialize

# Match an incident code, and the phrase a service desk uses to close a ticket as a duplicate.
_INCIDENT_CODE_PATTERN = r"(INC[0-9]{12})(?![0-9])"
_DUPLICATE_OF_PATTERN = rf"(?i:duplicado de ){_INCIDENT_CODE_PATTERN}"


def find_duplicate_chain_roots(closed_rows: DataFrame) -> DataFrame:
    """Resolve each ticket closed as a duplicate to the original at the root of its chain."""
    parent = regexp_extract("resolution_description", _DUPLICATE_OF_PATTERN, 1)
    links = (
        get_latest_tickets(closed_rows.withColumn("parent", parent))
        .filter(col("parent") != "")
        .select(col("incident_code").alias("node"), "parent")
    )
    return find_chain_roots(links).toDF(
        "incident_code", "parent_code", "root_code", "hops"
    )


def related_incident_clusters(report_rows: DataFrame) -> DataFrame:
    """Cluster tickets linked by direct or transitive mentions, using the smallest code as the ID."""
    text = concat_ws(" ", "incident_description", "resolution_description")
    mentions = report_rows.filter(
        col("incident_code").isNotNull() & text.contains("INC")
    ).select(
        col("incident_code").alias("a"),
        explode(regexp_extract_all(text, lit(_INCIDENT_CODE_PATTERN))).alias("b"),
    )
    members = connected_components(mentions)
    clusters = materialize(
        members.groupBy("component").agg(
            F.min("node").alias("cluster_code"), count("*").alias("cluster_size")
        )
    )
    joined = join_summary(
        members, clusters, ["component"], count="cluster_size", spread_by="node"
    )
    return joined.select(
        col("node").alias("incident_code"), "cluster_code", "cluster_size"
    )

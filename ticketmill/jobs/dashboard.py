"""Build the response to a dashboard request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketmill.operators.payload import dashboard_payload, payload_json
from ticketmill.operators.requests import Request


def build_dashboard_response(
    raised: DataFrame,
    incidents: DataFrame,
    start_date: str,
    end_date: str,
    customer_groups: Sequence[str],
    granularity: str,
    calendar: DataFrame | None = None,
) -> str:
    """Return the eight results of a request as a single JSON document.

    ``raised`` and ``incidents`` may come from the warehouse or from a database; the request's
    filters are pushed down to either source.
    """
    request = Request(start_date, end_date, customer_groups, granularity)
    (response,) = payload_json(
        dashboard_payload(raised, incidents, request, calendar)
    ).collect()
    return response.document

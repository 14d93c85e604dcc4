"""A synthetic report of eleven incidents, small enough to verify every metric by hand."""

from tests.builders import ticket

DEPARTMENTS = (("OPS", "IT"), ("PAY", "Finance"))

_COLUMNS = (
    "customer_company_group",
    "creation_tstamp",
    "resolution_tstamp",
    "priority",
    "inc_type",
    "client_dept",
)
_CLOSED = {
    "I01": (
        "A",
        "03/01/2022 08:00",
        "03/01/2022 12:59",
        "Crítica",
        "Failure",
        "Systems (OPS)",
    ),
    "I02": (
        "A",
        "03/01/2022 09:00",
        "03/01/2022 17:00",
        "Alta",
        "Failure",
        "Systems (OPS)",
    ),
    "I03": (
        "B",
        "03/01/2022 10:00",
        "03/01/2022 19:00",
        "Alta",
        "Request",
        "Payroll (PAY)",
    ),
    "I04": ("A", "10/01/2022 00:00", "12/01/2022 00:00", "Media", "Request", None),
    "I05": (
        "A",
        "31/01/2022 00:00",
        "06/02/2022 00:00",
        "Media",
        "Failure",
        "Legal (LAW)",
    ),
    "I06": ("B", "1/2/2022 9:5", "01/02/2022 08:35", "Baja", None, "Payroll (PAY)"),
    "I07": (
        "A",
        "01/02/2022 00:00",
        "17/02/2022 00:00",
        "Baja",
        "Failure",
        "Sys (North) (OPS)",
    ),
    "I08": (
        "A",
        "02/02/2022 00:00",
        "02/02/2022 10:00",
        "Baja",
        "Request",
        "Systems (OPS)",
    ),
    "I09": ("A", "02/02/2022 06:00", "pending", "Alta", "Failure", "Systems (OPS)"),
}
_BACKLOG = {
    "I10": ("B", "15/12/2021 12:00", None, "Baja", "Request", "Payroll (PAY)"),
    "I11": ("A", "02/02/2022 07:00", None, "Crítica", "Failure", "Systems (OPS)"),
}
_RAISED = {code: cells for code, cells in (_CLOSED | _BACKLOG).items() if code != "I10"}

TICKETS = [
    ticket(code, kind, row_no=row_no, **dict(zip(_COLUMNS, cells)))
    for kind, sheet in {
        "closed": _CLOSED,
        "backlog": _BACKLOG,
        "raised": _RAISED,
    }.items()
    for row_no, (code, cells) in enumerate(sheet.items(), 3)
]

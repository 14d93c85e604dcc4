"""Parse department values of the form ``Description (CODE)``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, replace, split

from ticketmill.functions import ColumnOrName
from ticketmill.policy import NO_DEPARTMENT


def split_department(text: ColumnOrName) -> dict[str, Column]:
    """Split a value into ``department_desc`` and ``department_code`` without trimming.

    The delimiters are ``" ("`` and ``")"``, so if there are several parenthesised parts, the
    first is the code. Text without parentheses has a null code.
    """
    # Normalise both delimiters to ")", since a single-character split avoids the regex engine.
    parts = split(replace(text, lit(" ("), lit(")")), r"\)", 3)
    return {"department_desc": get(parts, 0), "department_code": get(parts, 1)}


def default_department(name: ColumnOrName) -> Column:
    """Return the department name, or the ``NO_DEPARTMENT`` placeholder if it is null."""
    return coalesce(name, lit(NO_DEPARTMENT))

"""Names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(name: str, table: DataFrame) -> str:
    """``name``, with underscores behind it as long as the table has such a column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name

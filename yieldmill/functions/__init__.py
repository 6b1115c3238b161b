"""Column expressions that are independent of the session time zone and ANSI mode."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def constant(values: list | dict, schema: str) -> Column:
    """Build a literal column with the given schema from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(values)), schema)

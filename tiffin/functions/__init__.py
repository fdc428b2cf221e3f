"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def named_struct(**fields: Column | str | float | None) -> Column:
    """Build a struct from columns and literals. Strings are literals, not column names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))

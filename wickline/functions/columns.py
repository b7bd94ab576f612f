"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none matches."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(otherwise)
    )


def has_text(text: ColumnOrName) -> Column:
    """Check whether a string contains a non-whitespace character; false for null."""
    return coalesce(as_column(text).rlike(r"(?U)\S"), lit(False))


def is_unnamed(ticker: ColumnOrName) -> Column:
    """Check whether a ticker is null, empty or only spaces."""
    return coalesce(trim(ticker), lit("")) == ""

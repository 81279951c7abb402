"""Schema-agnostic scalar predicates and conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]+"


def field(value: Column | str) -> Column:
    """Resolve a name to a top-level column, even if it contains dots. Return a ``Column`` unchanged."""
    if isinstance(value, str):
        return F.expr("`" + value.replace("`", "``") + "`")
    return value


def full_match(text: Column | str, pattern: str) -> Column:
    """True if the Java regex matches the entire string; false otherwise, including for null.

    ``^`` and ``$`` are not enough for this, because ``$`` also matches before a trailing newline.
    """
    return F.coalesce(field(text).rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def is_positive(number: Column | str) -> Column:
    """True for numbers above zero; false otherwise, including for null. Supports Parquet predicate pushdown."""
    number = field(number)
    return number.isNotNull() & (number > 0)


def to_text(value: Column | str) -> Column:
    """Cast a value of any type to a string, preserving nulls."""
    return field(value).cast("string")


def is_int_text(text: Column | str) -> Column:
    """True if the string is an optional sign followed by ASCII digits and fits in a 32-bit integer."""
    return full_match(text, INTEGER_PATTERN) & field(text).try_cast("int").isNotNull()


def parse_int(text: Column | str, default: int = 0) -> Column:
    """Strictly parse a string as a 32-bit integer. Null returns ``default``; malformed input fails the job.

    A plain cast would accept surrounding whitespace, and a lenient one would mask invalid input as the default.
    """
    text = to_text(text)
    parse_error = F.raise_error(
        F.concat(F.lit("not a 32-bit integer: '"), text, F.lit("'"))
    )
    return (
        F.when(text.isNull(), default)
        .when(is_int_text(text), text.try_cast("int"))
        .otherwise(parse_error)
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, without clamping. Return null if either operand is null or the denominator is zero."""
    return F.try_divide(field(numerator), field(denominator).cast("double"))


def clamp(value: Column | str, min_value: float, max_value: float) -> Column:
    """Clamp a non-null value to the range from ``min_value`` to ``max_value``."""
    return F.greatest(F.lit(min_value), F.least(F.lit(max_value), field(value)))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(field(value), F.lit(0))

"""Parse grades from raw export text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# A decimal number, optionally padded with ASCII whitespace. A cast alone accepts "12d" and "nan".
_NUMBER_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def parse_grade(text: Column) -> Column:
    """Parse `text` as a bigint, truncating toward zero. Return null if invalid or out of range."""
    number = text.try_cast("double")
    return when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(number) < 2.0**63), number.cast("bigint")
    )

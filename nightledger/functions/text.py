"""Text field parsing and cleaning. Parsers return null unless the input matches the expected format exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw timestamps look like 2024-02-26 21:40:00. Amounts use a decimal comma, with up to 10 digits before it and 2 after.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
AMOUNT_PATTERN = r"\A-?\d{1,10}(,\d{1,2})?\z"

# Full name of an unknown client: three empty parts joined by two spaces.
EMPTY_FULL_NAME = "  "


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, returning null if it is not a valid timestamp."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as a decimal amount. Malformed input yields null and is never trimmed or truncated."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(text.rlike(AMOUNT_PATTERN), normalized.try_cast("decimal(12,2)"))


def card_number() -> Column:
    """Trim leading and trailing spaces from ``card_num``, returning null if the result is empty."""
    return F.expr("nullif(trim(card_num), '')")


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. Null parts become empty strings and keep their separator."""
    return F.expr(
        "concat_ws(' ', coalesce(last_name, ''), coalesce(first_name, ''), coalesce(patronymic, ''))"
    )

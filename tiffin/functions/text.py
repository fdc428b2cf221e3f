"""Column functions for normalising text and parsing string-encoded lists."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    split,
    translate,
    trim,
    when,
)

from tiffin.functions import ColumnOrName


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether the text contains only ASCII (single-byte) characters."""
    return octet_length(text) == length(text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii(text), lower(text)).otherwise(translated)


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse ``["a","b"]`` or ``a, b`` into an array of ids, keeping duplicates."""
    for char in '[]" ':
        text = replace(text, lit(char))
    return array_remove(split(text, ","), "")


def normalize_payment_method(text: ColumnOrName) -> Column:
    """Trim and lowercase a payment method, defaulting to ``unknown`` if it is null or blank."""
    return coalesce(nullif(ascii_lower(trim(text)), lit("")), lit("unknown"))

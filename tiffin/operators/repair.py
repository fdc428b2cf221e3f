"""Repair text that a producer escaped, quoted or decoded with the wrong encoding (mojibake)."""

import codecs
import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    pandas_udf,
    raise_error,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType

from tiffin.functions.text import is_ascii

# Single-character escapes, mapping the character after the backslash to its replacement.
_SIMPLE_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
    "\n": "",
}
_ESCAPE_PATTERN = re.compile(
    r"""\\(?:
        (?P<simple>[\\'"abfnrtv\n])
      | (?P<octal>[0-7]{1,3})
      | (?P<hex>x[0-9a-fA-F]{2} | u[0-9a-fA-F]{4} | U[0-9a-fA-F]{8})
      | N\{(?P<name>[^}]+)\}
      | (?P<broken>[xuUN] | \Z)
    )""",
    re.VERBOSE,
)
# Encodings in which ASCII bytes always decode to the same ASCII characters.
_ASCII_SUPERSETS = ("utf-8", "ascii", "iso8859-", "cp125")


def _expand_escape(escape: re.Match) -> str:
    body = escape[escape.lastgroup]
    match escape.lastgroup:
        case "simple":
            return _SIMPLE_ESCAPES[body]
        case "octal":
            return chr(int(body, 8))
        case "hex":
            return chr(int(body[1:], 16))
        case "name":
            return unicodedata.lookup(body)
    raise ValueError(f"incomplete escape {escape[0]!r}")


def _decode_text(text: str, encoding: str) -> str | None:
    """Unescape ``text`` and decode its code points as bytes, returning None on failure."""
    try:
        return str(bytes(map(ord, _ESCAPE_PATTERN.sub(_expand_escape, text))), encoding)
    except (ValueError, KeyError, OverflowError):
        return None


def _decode_text_column(text: Column, encoding: str) -> Column:
    @pandas_udf(StringType())
    def decode_batch(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: _decode_text(value, encoding), na_action="ignore"
        )

    if not codecs.lookup(encoding).name.startswith(_ASCII_SUPERSETS):
        return decode_batch(try_validate_utf8(text))
    # Most values are ASCII with no backslash and need no decoding, so pass the UDF a null instead.
    text = try_validate_utf8(text)
    is_plain_ascii = is_ascii(text) & ~text.contains("\\")
    return when(is_plain_ascii, text).otherwise(
        decode_batch(when(~is_plain_ascii, text))
    )


def repair_columns(
    df: DataFrame, columns: Sequence[str], encoding: str = "utf-8", strict: bool = False
) -> DataFrame:
    r"""Replace text columns with their repaired values, adding a ``<column>_failed`` flag for each.

    Expands backslash escapes, decodes the result as bytes in ``encoding``, and strips outer double
    quotes, so that both ``"Caf\303\251"`` and ``CafÃ©`` become ``Café``. Text that
    cannot be decoded, including text whose accents are already correct, is left unchanged and
    flagged as failed. With ``strict=True``, it fails the job instead.
    """
    for name in columns:
        original = col(name)
        decoded = col("_restored")
        failed = original.isNotNull() & decoded.isNull()
        if strict:
            error_message = concat(lit(f"cannot repair {name}: "), original)
            failed = when(failed, raise_error(error_message)).otherwise(False)
        repaired = when(failed, original).otherwise(btrim(decoded, lit('"')))
        df = (
            df.withColumn("_restored", _decode_text_column(original, encoding))
            .withColumns({name: repaired, f"{name}_failed": failed})
            .drop("_restored")
        )
    return df

"""Tests for text repair. All malformed text is synthetic."""

import ast
import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, run_sql
from tiffin.operators.repair import repair_columns
from tiffin.plans.quality import repair_text

ESCAPE_FRAGMENTS = [
    "\\",
    "\\\\",
    "\\n",
    "\\\n",
    "\\q",
    "\\x",
    "\\x41",
    "\\303\\251",
    "\\303",
    "\\777",
    "\\8",
    "\\u00",
    "\\u0041",
    "\\u20ac",
    "\\U00000041",
    "\\UFFFFFFFF",
    "\\N{DIGIT ONE}",
    "\\N{nothing}",
    "\\N{}",
    "\\N",
    '"',
    "\\42",
    "a",
    "4",
    " ",
    "Ã©",
    "é",
    "日",
]
MALFORMED_TEXT = st.lists(st.sampled_from(ESCAPE_FRAGMENTS), max_size=4).map("".join)


def repaired(spark, texts, **options):
    result = repair_columns(
        make_df(spark, "text string", [(t,) for t in texts]), ["text"], **options
    )
    return [tuple(row) for row in result.collect()]


def unescape_with_python(text):
    """Return the expected (text, failed) pair, using Python's own parser to expand escapes."""
    try:
        with warnings.catch_warnings(action="ignore"):
            unescaped = ast.literal_eval(f"'''{text}'''")
        return bytearray(map(ord, unescaped)).decode().strip('"'), False
    except (SyntaxError, ValueError):
        return text, True


def test_repairs_escapes_mojibake_and_quotes(spark):
    texts = [
        '"Caf\\303\\251"',
        "CafÃ©",
        "Caf\\xc3\\xa9",
        '""Caf\\u00c3\\N{COPYRIGHT SIGN}',
    ]
    assert repaired(spark, texts) == [("Café", False)] * len(texts)


def test_valid_text_is_unchanged(spark):
    texts = [None, "", ' "Large" size ', "a \\ b"]
    assert repaired(spark, texts) == [(text, False) for text in texts]


def test_unrepairable_text_is_unchanged_and_flagged(spark):
    texts = ['"Café"', "日本", "end\\", "\\x4", "\\400", "\\N{no such letter}"]
    assert repaired(spark, texts) == [(text, True) for text in texts]


def test_invalid_utf8_is_flagged_without_failing_job(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FE' AS STRING) AS text")
    assert repair_columns(invalid_df, ["text"]).select("text_failed").first() == (True,)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(MALFORMED_TEXT, min_size=200, max_size=300))
def test_unescaping_matches_python_string_literals(spark, texts):
    assert repaired(spark, texts) == [unescape_with_python(text) for text in texts]


def test_target_encoding_is_configurable(spark):
    assert repaired(spark, ["\\x80 5"], encoding="cp1252") == [("€ 5", False)]
    utf16_rows = repaired(spark, ["h\0i\0", "odd"], encoding="utf-16-le")
    assert utf16_rows == [("hi", False), ("odd", True)]


def test_strict_mode_raises_only_on_unrepairable_text(spark):
    assert repaired(spark, ["CafÃ©", None], strict=True) == [
        ("Café", False),
        (None, False),
    ]
    with pytest.raises(Exception, match="cannot repair text: Café"):
        repaired(spark, ["Café"], strict=True)


def test_repair_job_processes_every_row_of_all_three_tables(spark, sample_tables):
    rows = repair_text(spark, sample_tables).collect()
    tables = ("review_events", "restaurant_created_events", "menu_item_created_events")
    assert len(rows) == sum(
        run_sql(sample_tables, f"FROM {name}").num_rows for name in tables
    )
    literal_safe_rows = [
        row for row in rows if row.original and not set(row.original) & set("\r'")
    ]
    assert any(row.repaired != row.original for row in literal_safe_rows)
    assert all(
        (row.repaired, row.failed) == unescape_with_python(row.original)
        for row in literal_safe_rows
    )

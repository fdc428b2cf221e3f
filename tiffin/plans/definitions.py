"""DuckDB SQL reference implementations of the jobs that return exact results.

``sql/<module>/<job>.sql`` defines a job's expected output, favouring clarity over scalability, and
the tests compare the job against it. A definition reads the tables as views, in a UTC session. It
may also reference the CTEs in ``sql/shared`` and two kinds generated from the catalog:
``catalog_fields``, and ``logged_<topic>``, which contains a topic's decoded messages.
"""

import re
from functools import cache
from pathlib import Path

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS

_SQL_DIR = Path(__file__).with_name("sql")


def list_defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*/*.sql") if path.parent.name != "shared"
    )


def load_job_sql(job_name: str) -> str:
    """Load a job's SQL definition as a single statement."""
    (path,) = _SQL_DIR.glob(f"*/{job_name}.sql")
    return prepend_shared_ctes(path.read_text())


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query requires, in dependency order."""
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in _load_shared_ctes() and token not in required_ctes:
                collect_dependencies(_load_shared_ctes()[token])
                required_ctes[token] = _load_shared_ctes()[token]

    collect_dependencies(query)
    if not required_ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"


@cache
def _load_shared_ctes() -> dict[str, str]:
    file_ctes = {path.stem: path.read_text() for path in _SQL_DIR.glob("shared/*.sql")}
    topic_ctes = {
        f"logged_{topic}": _build_topic_decode_sql(topic) for topic in catalog.TOPICS
    }
    fields = ", ".join(
        f"('{topic}', '{field.name}', '{field.dataType.typeName()}')"
        for topic, schema in catalog.SCHEMAS.items()
        for field in schema
    )
    return (
        file_ctes
        | topic_ctes
        | {"catalog_fields": f"FROM (VALUES {fields}) t(topic, field, kind)"}
    )


def _build_topic_decode_sql(topic: str) -> str:
    field_exprs = ",\n".join(
        f'{_build_field_decode_sql(f"$.{field.name}", field.dataType)} AS "{field.name}"'
        for field in catalog.get_schema(topic)
    )
    calendar_exprs = ", ".join(
        f'{part}("timestamp")::INTEGER AS {part}' for part in CALENDAR_COLUMNS
    )
    messages_sql = (
        f"SELECT * EXCLUDE (body), {field_exprs} FROM payloads WHERE topic = '{topic}'"
    )
    return f"SELECT *, {calendar_exprs} FROM ({messages_sql})"


def _build_field_decode_sql(json_path: str, data_type: DataType) -> str:
    json_type = f"json_type(body, '{json_path}')"
    string_expr = f"json_extract_string(body, '{json_path}')"
    is_integer = f"{json_type} IN ('BIGINT', 'UBIGINT')"
    cast_expr = f"TRY_CAST({string_expr} AS {data_type.simpleString()})"
    match data_type:
        case StringType():
            return string_expr
        case BooleanType():
            return f"CASE WHEN {json_type} = 'BOOLEAN' THEN {cast_expr} END"
        case IntegerType() | LongType():
            return f"CASE WHEN {is_integer} THEN {cast_expr} END"
        case FloatType() | DoubleType():
            return (
                f"CASE WHEN {is_integer} OR {json_type} = 'DOUBLE' THEN {cast_expr} END"
            )
        case TimestampType():
            return (
                f"CASE WHEN {is_integer} THEN to_timestamp({string_expr}::BIGINT) "
                f"WHEN {string_expr} LIKE '____-__-__T%' THEN TRY_CAST({string_expr} AS TIMESTAMPTZ) END"
            )
    struct_fields = ", ".join(
        f"{field.name} := {_build_field_decode_sql(f'{json_path}.{field.name}', field.dataType)}"
        for field in data_type
    )
    return f"CASE WHEN {json_type} = 'OBJECT' THEN struct_pack({struct_fields}) END"

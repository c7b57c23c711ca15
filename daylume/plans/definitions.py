"""Reference SQL definitions of the archive queries."""

import re
from graphlib import TopologicalSorter
from pathlib import Path

# Expressions shared across definitions. ``name(column)`` in a definition expands to the matching template.
SQL_MACROS = {
    "trimmed": r"trim({0}, E' \t\r\n')",
    "as_number": r"CASE WHEN regexp_full_match({0}, '[ \t\r\n]*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?[ \t\r\n]*')"
    " AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END",
    "as_integer": r"CASE WHEN regexp_full_match({0}, '[ \t\r\n]*[-+]?\d+[ \t\r\n]*') THEN try_cast({0} AS BIGINT) END",
    "as_minute": "CASE WHEN strftime(try_strptime({0}, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = {0}"
    " THEN try_strptime({0}, '%Y-%m-%d %H:%M') END",
    "as_hour": "CASE WHEN strftime(try_strptime({0}, '%Y-%m-%d %H'), '%Y-%m-%d %H') = {0}"
    " THEN try_strptime({0}, '%Y-%m-%d %H') END",
    "as_hour_ending": r"CASE WHEN regexp_full_match({0}, '\d{{8}}([01]\d|2[0-4])')"
    " THEN try_strptime(left({0}, 8), '%Y%m%d') + to_hours(try_cast(right({0}, 2) AS INT)) END",
    "minute_text": "strftime({0}, '%Y-%m-%d %H:%M')",
    "hour_text": "strftime({0}, '%Y-%m-%d %H')",
    "local_time": "date_trunc('second', make_timestamp(epoch_us({0}))) + INTERVAL 9 HOUR",
    "season_of": "(substr({0}, 6, 2)::INT + 9) % 12 // 3",
    "is_clear_day": "(left({0}, 10) IN (SELECT clear_date::VARCHAR FROM clear_days))::INT",
    "pm10_level_of": "1 + ({0} > 30)::INT + ({0} > 80)::INT + ({0} > 150)::INT",
    "pm25_level_of": "1 + ({0} > 15)::INT + ({0} > 35)::INT + ({0} > 75)::INT",
    "folder_of": "regexp_extract({0}, '(?s)^(.*)/', 1)",
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([^()]+)\)")


def list_definition_files() -> dict[str, Path]:
    """Return the SQL file paths keyed by definition name. Each file defines a query or a shared CTE."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql_definition(name: str) -> str:
    """Build one DuckDB statement over the archive tables, with the dependencies on ``-- uses:`` lines as CTEs."""
    files = list_definition_files()
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        sql_by_name[cte] = _MACRO_PATTERN.sub(
            _expand_macro, files[cte].read_text(encoding="utf-8")
        )
        dependencies[cte] = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[cte])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[cte] if dep not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    return f"({SQL_MACROS[call[1]].format(f'({call[2]})')})"

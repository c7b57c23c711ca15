"""Field parsing and quoting for individual CSV lines.

Spark's CSV reader validates only the columns a query selects, and applies one schema to all
files. Splitting lines here lets a loader validate every line against the header of its own file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Quoted commas are literal and ``""`` is an escaped quote."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def csv_value(fields: Column, index: Column | int) -> Column:
    """Return the field at the zero-based ``index``, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def csv_quote(text: Column) -> Column:
    """Escape a string as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_extract(field, _QUOTED_FIELD, 2))
    ).otherwise(field)

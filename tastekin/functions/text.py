"""Text cleaning and field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into a variable-length array of fields.

    A field is quoted only if quotes enclose all of it. Within a quoted field, commas are literal
    and a doubled quote is an escaped quote. All other quotes and all backslashes are literal.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(strip_first_and_last_char(field), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )


def strip_first_and_last_char(text: Column) -> Column:
    """Remove the first and last character of the text."""
    return F.substring(text, F.lit(2), F.length(text) - 2)


def is_valid_json(text: Column | str) -> Column:
    """Check for complete JSON; ``from_json`` alone accepts truncated input and trailing text."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2)


def extract_json_array(text: Column | str, key: str) -> Column:
    """Extract the array at ``key`` as JSON strings; null if it is missing or the JSON invalid."""
    parsed = F.from_json(text, f"`{key}` array<string>", _STRICT_JSON_OPTIONS)
    return F.when(is_valid_json(text), parsed[key])

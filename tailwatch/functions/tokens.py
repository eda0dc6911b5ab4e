"""Lenient casts of the loosely typed elements of a feed record.

Every element is read as a string token, because casting a string is several times faster than casting a VARIANT.
Spark's JSON parser would then return the same token for the number 1.9 and the string "1.9", so
:func:`mark_strings` first prefixes every JSON string with a space. A JSON null becomes a null token.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Tokens that evaluate to false; the single space represents the empty string.
FALSY = ("false", "0", "0.0", "-0.0", " ", "[]", "{}")

JSON_TYPES = ("null", "boolean", "number", "string", "array", "object")

# Maps a token's first character to its JSON type; any other character indicates a number.
JSON_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "f": "boolean",
    "t": "boolean",
    "[": "array",
    "{": "object",
}

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'


def mark_strings(json: Column) -> Column:
    """Prefix every string in the JSON text with a space, including object keys.

    A space after a closing quote is insignificant, so the regex is needed only when there are escaped quotes.
    """
    space_after_quotes = F.replace(json, F.lit('"'), F.lit('" '))
    return F.when(
        json.contains('\\"'), F.regexp_replace(json, _JSON_STRING, '" $1')
    ).otherwise(space_after_quotes)


def quote_numbers(json: Column) -> Column:
    """Quote every number in the JSON text so that the parser preserves its original formatting."""
    return F.regexp_replace(json, _UP_TO_NUMBER, '$1"$2"')


def token_at(record: Column, index: int) -> Column:
    """Return the token at a zero-based index of a record; null if out of bounds."""
    return F.get(record, index)


def clean_text(token: Column) -> Column:
    """Trim leading and trailing whitespace from a token; null if the result is empty."""
    return F.nullif(F.btrim(token, F.lit(WHITESPACE)), F.lit(""))


def parse_strict_long(token: Column) -> Column:
    """Cast a JSON integer to bigint; anything else, including a quoted integer, becomes null."""
    return F.when(~_is_string(token), token).try_cast("long")


def lenient_long(token: Column) -> Column:
    """Cast a number (truncated toward zero), integer string or boolean to bigint; anything else becomes null."""
    decimal_value = F.when(~_is_string(token), token).try_cast("decimal(38, 18)")
    return F.coalesce(
        token.try_cast("long"), decimal_value.try_cast("long"), _boolean_to_int(token)
    )


def lenient_double(token: Column) -> Column:
    """Cast a finite number (quoted or not) or a boolean to double; anything else becomes null."""
    number = F.when(~_is_string(token) | token.rlike(DECIMAL_NUMBER), token).try_cast(
        "double"
    )
    return F.when(F.abs(number) < float("inf"), number).otherwise(
        _boolean_to_int(token)
    )


def truthy(token: Column) -> Column:
    """Return false for ``false``, zero, ``""``, ``[]`` and ``{}``, null for null, and true otherwise."""
    return ~token.isin(*FALSY)


def token_type(token: Column) -> Column:
    """Return a token's JSON type as an index into ``JSON_TYPES``."""
    type_index = F.when(token.isNull(), JSON_TYPES.index("null"))
    for first_char, type_name in JSON_TYPE_BY_FIRST_CHAR.items():
        type_index = type_index.when(
            token.startswith(first_char), JSON_TYPES.index(type_name)
        )
    return type_index.otherwise(JSON_TYPES.index("number"))


def _is_string(token: Column) -> Column:
    return token.startswith(" ")


def _boolean_to_int(token: Column) -> Column:
    return F.when(token == "true", 1).when(token == "false", 0)

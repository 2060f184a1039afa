"""String expressions: category cleaning, lengths, tokens and mail bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a categorical value: space and tab.
_EDGE_CHARS = " \t"

# Characters that would end a field or a line, with their codes; the percent sign comes first.
_FIELD_CODES = [("%", "%25"), (",", "%2C"), ("\n", "%0A"), ("\r", "%0D")]

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as nan or inf do not match.
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Everything after the end of the first empty line; an empty line holds nothing
# or a lone carriage return. DOTALL so the body may span lines.
_BODY_AFTER_BLANK_LINE = r"(?s)^(?:|.*?\n)\r?\n(.*)$"


def blank_to_null(col: Column | str) -> Column:
    """Strip surrounding spaces and tabs; a value left empty becomes NULL. Case is kept.

    ``btrim`` with an explicit character set (a plain trim would leave the
    tabs) keeps the generated code small and avoids a regex per value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(_EDGE_CHARS)), F.lit(""))


def finite_number(col: Column | str) -> Column:
    """Text as a double; NULL where it isn't a finite decimal number, instead of an error."""
    c = F.col(col) if isinstance(col, str) else col
    number = F.when(c.rlike(rf"^{NUMBER}\z"), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def escape_field(col: Column | str) -> Column:
    """Text that can stand between the commas of one line: ``%``, comma and line ends as percent codes."""
    c = F.col(col) if isinstance(col, str) else col
    for char, code in _FIELD_CODES:
        c = F.replace(c, F.lit(char), F.lit(code))
    return c


def unescape_field(col: Column | str) -> Column:
    """The text that ``escape_field`` was given."""
    c = F.col(col) if isinstance(col, str) else col
    for char, code in reversed(_FIELD_CODES):
        c = F.replace(c, F.lit(code), F.lit(char))
    return c


def text_length(col: Column | str) -> Column:
    """Number of Unicode characters; 0 for NULL text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.length(c), F.lit(0)).cast("int")


def split_single_space(col: Column | str) -> Column:
    """Tokens between single spaces; empty tokens (double or edge spaces) are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def words_lower(col: Column | str) -> Column:
    """Lower-cased words split on runs of Unicode white space, empty tokens removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.lower(c), r"(?U)\s+", -1), lambda t: t != F.lit(""))


def message_body(col: Column | str) -> Column:
    """Text after the first empty line, unchanged; "" when there is no empty line."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, _BODY_AFTER_BLANK_LINE, 1)


def json_fields(col: Column | str, schema: str) -> Column:
    """Named fields of a JSON text column as a struct (absent keys are NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema)

"""Quote-aware CSV field access on a string column, with built-in expressions only.

A line is split into an ``array<string>`` of raw fields by one regular
expression, evaluated in the JVM. A field is either a well-formed quoted field
(``"..."`` with ``""`` for a quote inside) followed by a comma or the end of the
line, or any run of non-comma characters. Prefixing the line with a comma makes
every field start at a comma, so empty fields are never skipped: ``",,"`` has
three fields and an empty line has one.

Fields are unquoted only when they are read, so a job pays for the fields it
uses, not for the width of the line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats never step back, so fields of any length match in constant stack space.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Patterns end in \z: a dollar sign would also match before a line break at the end, such as a stray carriage return.
FIELD_PATTERN = rf",({QUOTED}(?=,|\z)|[^,]*)"
QUOTED_PATTERN = rf"^{QUOTED}\z"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def csv_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a CSV line as ``array<string>``."""
    # Most lines have no quotes. Splitting them at commas gives the same fields in a fraction of the time.
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Strip the outer quotes of a well-formed quoted field and undouble inner quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"') & field.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field(fields: Column, position: int) -> Column:
    """Unquoted field at a zero-based position; negative positions count from the end.

    Missing positions give NULL rather than an error, so short lines can be
    filtered afterwards.
    """
    index = position + 1 if position >= 0 else position
    return unquote(F.try_element_at(fields, F.lit(index)))


def text(value: Column) -> Column:
    """Empty text becomes NULL; anything else is kept exactly."""
    return F.nullif(value, F.lit(""))


def is_digits(value: Column) -> Column:
    return F.coalesce(value.rlike(r"^[0-9]+\z"), F.lit(False))


def to_number(value: Column) -> Column:
    """Decimal text to double; empty or non-numeric text gives NULL."""
    return F.when(value.rlike(NUMBER_PATTERN), value.try_cast("double"))


def first_year_in(name: Column, first: int, last: int) -> Column:
    """First year in ``[first, last]`` that occurs in a file name, as int, else NULL."""
    alternatives = "|".join(str(y) for y in range(first, last + 1))
    found = F.regexp_extract(name, f"({alternatives})", 1)
    return F.nullif(found, F.lit("")).cast("int")

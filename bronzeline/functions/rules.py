"""Column expressions for the bronze cleaning rules.

Every function takes and returns a ``pyspark.sql.Column`` built only from
built-in functions, so the whole cleaning chain stays inside one JVM-side,
code-generated projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bronzeline.specs import DECIMAL, FLAG, INTEGER, TEXT, TRUTHY

# A plain decimal number: optional sign, digits, optional '.' fraction.
PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"[+-]?[0-9]+"
# A calendar date written YYYY-MM-DD (the calendar check is separate).
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim ASCII spaces only; tabs and no-break spaces stay."""
    return F.trim(col(c))


def flag(c: Column | str, truthy: tuple[str, ...] = TRUTHY) -> Column:
    """Trimmed, lower-cased token in ``truthy`` is true, other text false, NULL stays NULL."""
    return F.lower(F.trim(col(c))).isin(*truthy)


def decimal(c: Column | str) -> Column:
    """Read a decimal-comma (or dot) number; anything but a plain number is NULL.

    Every ',' becomes '.', so '12,35' is 12.35 and '1,234' is 1.234, while
    '1.234,56' and '1 234,56' are NULL.  Surrounding ASCII spaces are allowed.
    """
    dotted = F.replace(col(c), F.lit(","), F.lit("."))
    return F.when(dotted.rlike(rf"^ *{PLAIN_DECIMAL} *$"), F.trim(dotted).cast("double"))


def integer(c: Column | str) -> Column:
    """Remove ASCII spaces used as thousands separators and read a 32-bit integer.

    '54 492' is 54492; '12.0', a no-break space or an out-of-range value give NULL.
    """
    packed = F.replace(col(c), F.lit(" "), F.lit(""))
    return F.when(packed.rlike(rf"^{PLAIN_INTEGER}$"), packed.try_cast("int"))


def typed_int(c: Column | str) -> Column:
    """Declared-type read of an int field: only a whole plain integer text survives."""
    c = col(c)
    return F.when(c.rlike(rf"^{PLAIN_INTEGER}$"), c.try_cast("int"))


def typed_double(c: Column | str) -> Column:
    """Declared-type read of a double field: only a whole plain decimal text survives."""
    c = col(c)
    return F.when(c.rlike(rf"^{PLAIN_DECIMAL}$"), c.cast("double"))


def plain_number(c: Column | str) -> Column:
    """Read a plain decimal number after trimming ASCII spaces, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(rf"^{PLAIN_DECIMAL}$"), t.cast("double"))


RULES = {TEXT: lambda c: col(c), FLAG: flag, DECIMAL: decimal, INTEGER: integer}


def apply_rule(rule: str, c: Column | str) -> Column:
    return RULES[rule](c)


def folder_value(path: Column | str) -> Column:
    """Text after 'ingest_date=' in a landing path, up to the next '/'."""
    return F.regexp_extract(col(path), r"ingest_date=([^/]*)", 1)


def is_calendar_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written YYYY-MM-DD; never NULL."""
    c = col(c)
    written = (F.length(c) == 10) & (c >= "0001") & c.rlike(ISO_DATE)
    return F.coalesce(written & c.try_cast("date").isNotNull(), F.lit(False))


def csv_field_count(line: Column | str, sep: str = ";") -> Column:
    """Number of ``sep``-separated fields, a separator inside a double-quoted field not counting.

    A field wrapped in double quotes is dropped before counting; an empty line has one field.
    Only lines with a quote go through the regular expression.
    """
    s, line = sep.replace("\\", "\\\\"), col(line)
    unquoted = F.regexp_replace(line, rf'(^|{s})"[^"]*"(?={s}|$)', "$1")
    separators = F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit("")))
    return F.when(F.contains(line, F.lit('"')), F.size(F.split(unquoted, s, -1))).otherwise(separators + 1)


def quarter_key(c: Column | str) -> Column:
    """Quarter label normalised for keys: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def normalised_text(c: Column | str) -> Column:
    """Text compared ignoring case and surrounding ASCII spaces."""
    return F.lower(F.trim(col(c)))


def non_empty_id(c: Column | str) -> Column:
    """True when a customer id is present after trimming ASCII spaces."""
    t = F.trim(col(c))
    return t.isNotNull() & (t != "")

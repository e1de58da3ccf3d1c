"""Splitting raw delimited lines into fields with built-in expressions.

A line is split at commas outside double quotes.  A quoted field loses its
enclosing quotes and a doubled quote inside it becomes one quote.  Text after
a closing quote belongs to the field as it stands, and a quote that is never
closed reaches to the end of the line.  A carriage return at the end, left by
files with Windows line ends, is not part of the last field.  An empty line
has no fields; ``'a,'`` has two.  The split is one regular expression
evaluated in the JVM, so a billion-line extract is split by the executors
that read it, without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The part of a field within its quotes, quotes doubled inside.  Possessive
# runs keep the matcher from recursing, however long the field is.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# One field and its comma.  The line gets a trailing comma so that every
# field, the last one included, ends in one; an unclosed quote takes it in.
_FIELD_WITH_COMMA = rf'(?:{_QUOTED}(?:"[^,]*+,|\z)|[^,]*+,)'


def raw_fields(line) -> Column:
    """``array<string>`` of the fields of a CSV line with their quotes still on."""
    line = F.col(line) if isinstance(line, str) else line
    line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    raw = F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_WITH_COMMA), 0),
                      lambda found: F.left(found, F.length(found) - 1))
    return F.when(line == "", F.array().cast("array<string>")).otherwise(raw)


def unquote(f: Column) -> Column:
    """A raw field without its enclosing quotes, doubled quotes made single."""
    within = F.regexp_extract(f, f"^{_QUOTED}", 0)
    after = F.substring(f, F.length(within) + 2, F.length(f))
    return F.when(f.startswith('"'), F.concat(
        F.replace(F.substring(within, F.lit(2), F.length(f)), F.lit('""'), F.lit('"')), after)).otherwise(f)


def split_fields(line) -> Column:
    """``array<string>`` of the fields of a CSV line, quotes removed."""
    return F.transform(raw_fields(line), unquote)


def field(fields, index: int) -> Column:
    """Zero-based field of a split line, NULL when the line has fewer fields."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, index)


def with_fields(df, line: str = "line", name: str = "_f"):
    """``df`` with the split fields of ``line`` as array column ``name``.

    Each line is split and unquoted once; read single fields with
    :func:`field`.  The array comes from a one-element ``explode``, not a
    plain projection.  Filters on values derived from the fields (such as a
    validation outcome) are then evaluated on the stored array: the
    optimizer cannot substitute the split expression into them, which would
    split each line once per field reference.  Keeping the unquoted array
    also keeps the per-field code small enough for the JIT compiler.
    """
    return df.select("*", F.explode(F.array(split_fields(line))).alias(name))

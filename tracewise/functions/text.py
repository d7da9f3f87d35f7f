"""Text expressions: blanks, delimiters, CSV field splitting, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its leading comma: a double-quoted field (doubled
# quotes inside) that ends at a comma or the end of the line, or else any
# run of non-commas.  The line is prefixed with a comma so every field,
# including an empty first one, is preceded by exactly one delimiter and no
# match is empty.  Possessive repetition keeps long quoted fields off the stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL; everything else, including spaces, is kept."""
    return F.nullif(c, F.lit(""))


def strip_commas(c: Column) -> Column:
    """Delete every comma and nothing else."""
    return F.translate(c, ",", "")


def csv_fields(line: Column) -> Column:
    """Split one CSV record into an array of field texts.

    Fields are separated by commas outside double quotes; a quoted field
    loses its enclosing quotes and a doubled quote inside it stands for one
    quote.  Empty fields stay empty text, so ``size`` of the result is the
    record's field count.  Lines without a quote, the usual case, are split
    on the literal comma; only quoted lines go through the regular
    expression and the per-field unquoting.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.when(F.instr(line, '"') > 0, F.transform(raw, unquote)).otherwise(
        F.split(line, ",", -1))


def join_names(first: Column, last: Column) -> Column:
    """First and last name joined by one space, skipping NULLs; NULL if both are."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last))


def strict_int(c: Column) -> Column:
    """Text of an optionally signed decimal integer as INT, else NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))

"""The tracing request as text lines in the service's own file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a request line in order; None is a field that the service keeps for itself.
LAYOUT = ("id", "nhs_no", None, None, "forename", "surname", "birth_date", "death_date", "sex", "postcode", None, None)


def _field(name: str | None) -> Column:
    """A field's text, quoted where it holds a comma, a quote or a line end."""
    if name is None:
        return F.lit("")
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def request_lines(batched: DataFrame) -> DataFrame:
    """``(request_number, batch_no, position, line)`` of numbered request rows."""
    return batched.select("request_number", "batch_no", "position",
                          F.concat_ws(",", *map(_field, LAYOUT)).alias("line"))


def write_request_files(lines: DataFrame, path: str, max_rows: int) -> None:
    """Text files below one folder per batch, lines in order, without a header."""
    (lines.select("batch_no", "position", "line").sortWithinPartitions("batch_no", "position")
     .select("batch_no", "line").write.partitionBy("batch_no").option("maxRecordsPerFile", max_rows).text(path))

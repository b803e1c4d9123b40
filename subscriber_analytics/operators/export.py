"""CSV export of a table: every row and column, with a header from the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.sinks.files import export_lines


def _as_text(field: T.StructField) -> Column:
    """A column as export text: digits, yyyy-mm-dd dates, True/False, fixed decimals."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def _quoted(text: Column) -> Column:
    """Quote a field holding a comma, quote, CR or LF, doubling inner quotes."""
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def export_text_columns(df: DataFrame) -> DataFrame:
    """Every column converted to its export text, names kept."""
    return df.select(*[_as_text(f).alias(f.name) for f in df.schema.fields])


def _header(df: DataFrame) -> str:
    return ",".join(df.columns)


def _row_lines(df: DataFrame) -> DataFrame:
    """One line of CSV text per row."""
    text = export_text_columns(df)
    return text.select(F.concat_ws(",", *[F.coalesce(_quoted(F.col(c)), F.lit("")) for c in df.columns]).alias("line"))


def csv_lines(df: DataFrame) -> DataFrame:
    """The export as lines: the header once, then one line per row (any order)."""
    return df.sparkSession.createDataFrame([(_header(df),)], "line string").unionByName(_row_lines(df))


def export_table_csv(df: DataFrame, path: str) -> DataFrame:
    """Write every row as CSV files with a header and CRLF line ends; return the lines.

    The files hold the returned lines as they are, so line breaks inside a
    field stay what they were.
    """
    export_lines(_row_lines(df), _header(df), path)
    return csv_lines(df)

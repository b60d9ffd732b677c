"""CSV files: the loader's text extracts and headered UTF-8 exports."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cdclake.sources.lake import first_line
from cdclake.spec import TableSpec

# Writing and reading use the same dialect: a header line, UTF-8, double
# quotes around text that needs them (a doubled quote inside), empty field
# for null.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true"}


def as_text_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Render typed columns as the loader's text forms."""
    cols = []
    for name, kind in spec.columns:
        c = F.col(name)
        if kind == "int_days":
            c = F.date_format(c, "yyyy-MM-dd")
        elif kind == "micros":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif kind == "bool":
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return df.select(*cols)


def write_csv(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Overwrite a folder of headered UTF-8 CSV files with the rows of ``df``."""
    as_text_columns(df, spec).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a folder of CSV files as text columns, found by header name in any order.

    Files may differ in the order of their columns: those with one header are
    read together, and the groups are put together by name.
    """
    by_header: dict[str, list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        by_header.setdefault(first_line(spark, unquote(file)), []).append(unquote(file))
    found = None
    for files in by_header.values():
        header = spark.read.options(**CSV_OPTIONS).csv(files[0]).columns
        schema = StructType([StructField(c, StringType()) for c in header])
        rows = spark.read.options(**CSV_OPTIONS, enforceSchema="false").schema(schema).csv(files).select(*spec.column_names)
        found = rows if found is None else found.union(rows)
    return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in spec.column_names])) if found is None else found

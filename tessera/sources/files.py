"""CSV and tab-separated text, and saved result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
             null_value: str = "NA", line_end: str = "\n") -> DataFrame:
    """Read delimited text with a header, without changing any field.

    Quoted fields may hold separators, doubled quotes, backslashes and line
    breaks, and keep white space at either end. Only an empty field or
    ``null_value`` is missing. Columns of ``schema`` are found by their name in
    the header, in any order; one that the header lacks is missing throughout.
    A value that doesn't fit its declared type stops the read instead of
    turning into NULL. Files of one path share one header. A file is read by one
    task, as a line break may belong to a field, so keep single files moderate.

    Give ``schema`` in production; without one the types are inferred, which
    costs an extra pass over the data.
    """
    reader = spark.read.options(header=True, sep=sep, lineSep=line_end, multiLine=True, quote='"', escape='"',
                                nullValue=null_value, emptyValue=null_value)
    if not schema:
        return reader.option("inferSchema", True).csv(path)
    declared = {f.name: f for f in StructType.fromDDL(schema)}
    present = [declared[name] for name in reader.csv(path).columns]
    rows = reader.schema(StructType(present)).options(enforceSchema=False, mode="FAILFAST").csv(path)
    absent = {f.name: F.lit(None).cast(f.dataType) for f in declared.values() if f not in present}
    return rows.withColumns(absent).select(*declared)


def tsv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    return csv_scan(spark, path, schema=schema, sep="\t")


def csv_sink(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
             lossless: bool = False) -> None:
    """Write a table as CSV with a header and no index column.

    ``single_file`` gathers the rows into one part file; only use it for
    small, already aggregated tables such as a predictions file. ``lossless``
    quotes every field and writes NULL as ``NA``, so that ``csv_scan`` gives
    the same text back.
    """
    out = (df.coalesce(1) if single_file else df).write.mode(mode).option("header", True)
    if lossless:
        out = out.options(quoteAll=True, escape='"', lineSep="\n", nullValue="NA", emptyValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    out.csv(path)


def save_results(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Persist a metrics or predictions table as Parquet."""
    df.write.mode(mode).parquet(path)


def load_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

"""What the corpus operators share: word pattern, text columns, saved steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir
from tessera.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"  # a word is a run of anything but ASCII white space
FIRST_ID = -(1 << 63)  # rows without a doc_id stand before all others


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def whole_text() -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """A number for what a row holds; rows of equal ``doc_id`` and text share it."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)), F.md5(whole_text()))


def word_count() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the shared folder and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

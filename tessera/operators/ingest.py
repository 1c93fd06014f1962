"""Validated, idempotent loading: quarantine invalid rows and merge the rest
into a key-unique Parquet table.

Tables are append-only: each merge writes the partitions it touches, merged
"latest wins" per key over (the partition's current rows) and (incoming
rows), into a new version folder ``v=<version>``. A small manifest, written
last, names the version that holds each partition, so a read costs one
listing, one small file and one scan however many merges came before.
Nothing is ever deleted or overwritten, a failed merge leaves no manifest
behind, and re-running a merge with the same input gives the same table.
One writer at a time may change a table.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from tessera.session import shared_dir


def quarantine_split(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows by validity. ``rules`` pairs a reason with a column that is
    true when the row breaks the rule (a NULL test result counts as valid).
    Returns (valid rows, invalid rows with an array of reasons)."""
    reasons = F.filter(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in rules]),
                       lambda r: r.isNotNull())
    tagged = df.withColumn("_reasons", reasons)
    valid = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
    invalid = tagged.filter(F.size("_reasons") > 0).withColumn("reason", F.array_join("_reasons", "; ")).drop(
        "_reasons")
    return valid, invalid


def _locate(spark: SparkSession, path: str) -> tuple:
    """File system and path objects of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _locate(spark, path)
    return fs.exists(hpath)


def latest_per_key(df: DataFrame, keys: list[str], order: str | None) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (exact copies
    collapse; among full ties the smallest row wins, so the choice is
    deterministic)."""
    if order is None:
        return df.dropDuplicates(keys)
    others = [c for c in dict.fromkeys([order, *df.columns]) if c not in keys]
    return df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_r")).select(*keys, "_r.*").select(*df.columns)


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _locate(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _current_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """Version folder of every partition folder, by the newest manifest."""
    manifests = [name for name in _names(spark, f"{target}/_manifests") if name.endswith(".json")]
    if not manifests:
        return {}
    fs, hpath = _locate(spark, f"{target}/_manifests/{manifests[-1]}")
    stream = fs.open(hpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_version(spark: SparkSession, rows: DataFrame, target: str, partition_col: str,
                   replaced: dict[str, str]) -> None:
    """Write ``rows`` as a new version; it and ``replaced`` make up the table
    once the manifest stands under its final name."""
    version = new_version()
    # rebalancing splits a large partition over several tasks
    (rows.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col)
     .parquet(f"{target}/v={version}"))
    written = [name for name in _names(spark, f"{target}/v={version}") if name.startswith(f"{partition_col}=")]
    manifest = replaced | dict.fromkeys(written, f"v={version}")
    fs, unfinished = _locate(spark, f"{target}/_manifests/{version}.unfinished")
    stream = fs.create(unfinished)
    stream.write(bytearray(json.dumps(manifest), "utf-8"))
    stream.close()
    if not fs.rename(unfinished, _locate(spark, f"{target}/_manifests/{version}.json")[1]):
        raise OSError(f"the manifest of version {version} could not be written under {target}")


def new_version() -> str:
    """A sortable, unique version name."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def read_versioned(spark: SparkSession, target: str, partition_col: str, schema: str | None = None) -> DataFrame | None:
    """The current table, each partition from the version that holds it now.
    With no rows yet, an empty table of ``schema`` (or None)."""
    current = _current_versions(spark, target)
    if not current:
        return spark.createDataFrame([], schema) if schema else None
    folders = [f"{target}/{version}/{partition}" for partition, version in sorted(current.items())]
    return spark.read.option("basePath", target).parquet(*folders).drop("v")


def merge_by_key(spark: SparkSession, incoming: DataFrame, target: str, keys: list[str], partition_col: str,
                 order: str | None = None) -> None:
    """Upsert ``incoming`` into the versioned table at ``target``, partitioned
    by ``partition_col``: per key, the row with the greatest ``order`` wins,
    whichever came first. Without ``order`` an incoming row replaces a stored one."""
    cols = incoming.columns
    fresh = incoming.withColumn("_pri", F.lit(1))
    stored = read_versioned(spark, target, partition_col)
    if stored is not None:
        parts = incoming.select(partition_col).distinct()
        stored = stored.select(*cols).join(parts, partition_col, "left_semi").withColumn("_pri", F.lit(0))
        fresh = stored.unionByName(fresh)
    merged = latest_per_key(fresh.withColumn("_rank", F.col(order or "_pri")).drop("_pri"), keys, "_rank").drop("_rank")
    _write_version(spark, merged, target, partition_col, _current_versions(spark, target))


def replace_partitions(spark: SparkSession, rows: DataFrame, target: str, partition_col: str, values: list) -> None:
    """Put ``rows`` in place of the partitions ``values`` (dates or whole
    numbers) of the versioned table at ``target``. A partition without rows is
    gone afterwards; the others stay."""
    gone = {f"{partition_col}={value}" for value in values}
    kept = {name: version for name, version in _current_versions(spark, target).items() if name not in gone}
    _write_version(spark, rows, target, partition_col, kept)


def run_location(spark: SparkSession, name: str, source: str) -> str:
    """A fresh folder for one run's outputs of job ``name`` on ``source``."""
    return f"{table_location(spark, name, source)}/run-{new_version()}"


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """A location under the shared folder for table ``name`` built from
    ``source``; distinct sources get distinct tables."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tables/{name}/{tag}"

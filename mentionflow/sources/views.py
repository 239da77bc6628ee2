"""Stored serving views: keyed Parquet tables partitioned by period.

A view is a Parquet dataset under ``<root>/<name>``, partitioned by a
``period`` column derived from ``bucket_start`` (a day for second to hour
grains, a month for day and week grains, a year above), optionally below a
``grain`` partition.  A write of a key replaces the row stored for that key.

``upsert_view`` rewrites only the partitions a batch touches: it reads those
partitions, drops stored rows whose key is in the batch, adds the batch, and
writes the merged partitions back with a dynamic partition overwrite, which
swaps them in at job commit.  If that is interrupted, the next upsert finishes it.
Writes carry totals, never increments, so replaying a batch changes nothing.  One writer per view at a time; readers may
see a partition disappear for the moment of the swap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mentionflow.config import run_dir

SERIES_SCHEMA = "ticker STRING, bucket_start TIMESTAMP, frequency BIGINT, sentiment BIGINT"
BOARD_SCHEMA = SERIES_SCHEMA + ", rank INT"
BARS_SCHEMA = (
    "ticker STRING, bucket_start TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume DOUBLE"
)
SNAPSHOT_SCHEMA = "timestamp BIGINT, id INT, ticker STRING, frequency BIGINT, sentiment BIGINT"
PANE_SCHEMA = "ticker STRING, pane_start TIMESTAMP, frequency BIGINT, sentiment BIGINT"
POLARITY_BATCH_SCHEMA = "batch_start TIMESTAMP, polarity STRING, count BIGINT"

SERIES_KEY = ["ticker", "bucket_start"]
BARS_KEY = ["ticker", "bucket_start"]
SNAPSHOT_KEY = ["timestamp", "id"]

# Partition granularity of the ``period`` column for each grain.
PERIOD_FORMAT = {
    "second": "yyyy-MM-dd",
    "minute": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd",
    "day": "yyyy-MM",
    "week": "yyyy-MM",
    "month": "yyyy",
    "year": "yyyy",
}


def period_of(ts: Column, grain: str = "hour") -> Column:
    """Partition label of a bucket start for views of ``grain``."""
    return F.date_format(ts, PERIOD_FORMAT[grain])


def period_by_grain(ts: Column, grain: Column) -> Column:
    """Partition label when the grain varies per row."""
    expr = None
    for g, fmt in PERIOD_FORMAT.items():
        expr = (F.when(grain == g, F.date_format(ts, fmt)) if expr is None
                else expr.when(grain == g, F.date_format(ts, fmt)))
    return expr


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def view_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_view(
    spark: SparkSession,
    root: str,
    name: str,
    schema: str,
    partitions: Sequence[str] = ("period",),
) -> DataFrame:
    """Scan a stored view with its declared schema; a missing view is an error."""
    path = view_path(root, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"view {name!r} does not exist under {root}")
    full = schema + "".join(f", {p} STRING" for p in partitions)
    return spark.read.schema(_schema(spark, full)).parquet(path)


def rebalanced(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint lets adaptive execution pack each partition folder into
    a few right-sized files and split an oversized one, instead of every task
    writing a small file into every folder.
    """
    return df.hint("rebalance", *partitions) if partitions else df


def write_view(
    df: DataFrame,
    root: str,
    name: str,
    partitions: Sequence[str] = ("period",),
) -> None:
    """Replace the partitions present in ``df`` (dynamic overwrite); others stay."""
    (
        rebalanced(df, partitions).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(view_path(root, name))
    )


SEP = "\u0001"


def _partition_key(partitions: Sequence[str]) -> Column:
    """One string per partition; a filter on it prunes the scan to those partitions."""
    if len(partitions) == 1:
        return F.col(partitions[0])
    return F.concat_ws(SEP, *[F.col(p) for p in partitions])


def upsert_view(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    name: str,
    key: Sequence[str],
    partitions: Sequence[str] = ("period",),
) -> None:
    """Insert or replace ``rows`` by ``key``; ``rows`` carries the partition columns.

    The partitions touched by ``rows`` are listed first (one small distinct
    query, bounded by the number of periods in the batch) so the scan of the
    stored view prunes to them.
    """
    path = view_path(root, name)
    key = list(key)
    _finish_interrupted(spark, root, name, partitions)
    if not path_exists(spark, path):
        write_view(rows, root, name, partitions)
        return
    # The batch is needed three times, so it is computed once and stored.
    staged = run_dir(spark, "upsert")
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    touched = [tuple(r) for r in rows.select(*partitions).distinct().collect()]
    if not touched:
        return
    stored = spark.read.schema(rows.schema).parquet(path)
    kept = stored.where(_partition_key(partitions).isin([SEP.join(v) for v in touched])).join(rows.select(*key).distinct(), key, "left_anti")
    merged = rows.unionByName(kept.select(*rows.columns))
    # While partitions are swapped in, their stored rows may be gone for a moment.  The merged
    # rows are kept whole until that is done, so that the next upsert can finish it.
    pending = f"{_pending_path(root, name)}/{uuid.uuid4().hex}"
    merged.write.parquet(pending)
    write_view(spark.read.parquet(pending), root, name, partitions)
    remove_own_folder(spark, pending)
    remove_own_folder(spark, staged)


def _pending_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_pending/{name}"


def _finish_interrupted(spark: SparkSession, root: str, name: str, partitions: Sequence[str]) -> None:
    """Swap in the partitions of an upsert that was stopped after merging them.

    Its folder is marked as done, not removed.
    """
    fs, folder = _fs(spark, _pending_path(root, name))
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        pending = status.getPath().toString()
        if path_exists(spark, f"{pending}/_SUCCESS") and not path_exists(spark, f"{pending}/_DONE"):
            write_view(spark.read.parquet(pending), root, name, partitions)
            _fs(spark, pending)[0].create(_fs(spark, f"{pending}/_DONE")[1]).close()


def append_versions(
    rows: DataFrame,
    root: str,
    name: str,
    version: int,
    partitions: Sequence[str] = ("period",),
) -> None:
    """Merge-on-read write: append ``rows`` stamped with ``version``.

    For high-rate streams, where rewriting every touched partition each
    trigger costs more than the change itself.  Each write costs only the
    changed rows; :func:`read_latest` resolves keys at read time and
    :func:`compact_versions` folds old versions away.  Appending the same
    version twice (a replayed batch) adds identical rows, which resolve to the
    same result.
    """
    stamped = rows.withColumn("version", F.lit(version).cast("bigint"))
    rebalanced(stamped, partitions).write.mode("append").partitionBy(*partitions).parquet(view_path(root, name))


def _newest(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    newest = Window.partitionBy(*key).orderBy(F.desc("version"))
    return stored.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


def read_latest(
    spark: SparkSession,
    root: str,
    name: str,
    schema: str,
    key: Sequence[str],
    partitions: Sequence[str] = ("period",),
) -> DataFrame:
    """The newest version of every key of a merge-on-read view (version dropped).

    Each window partition holds the versions of one key, so it stays small.
    """
    stored = read_view(spark, root, name, schema + ", version BIGINT", partitions)
    return _newest(stored, list(key) + [p for p in partitions if p not in key]).drop("version")


def compact_versions(
    spark: SparkSession,
    root: str,
    name: str,
    schema: str,
    key: Sequence[str],
    partitions: Sequence[str] = ("period",),
) -> None:
    """Rewrite every partition with only the newest version of each key."""
    stored = read_view(spark, root, name, schema + ", version BIGINT", partitions)
    write_view(_newest(stored, list(key) + [p for p in partitions if p not in key]), root, name, partitions)


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write a view as CSV with a header; times keep microseconds and the UTC offset."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def import_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load CSV written by :func:`export_csv` with a declared schema, never inferred."""
    return (
        spark.read.schema(_schema(spark, schema))
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def summarize(view: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Row count, the first row by key (byte order) with its ``column``, and the sum of ``column``.

    One aggregate with partial aggregation; an empty view gives count 0 and nulls.
    """
    first = F.min(F.struct(*[F.col(k) for k in key], F.col(column).alias("_value")))
    return view.agg(
        F.count(F.lit(1)).alias("row_count"),
        first.alias("_first"),
        F.sum(column).cast("bigint").alias("_sum"),
    ).select(
        "row_count",
        *[F.col(f"_first.{k}").alias(f"first_{k}") for k in key],
        F.col("_first._value").alias(f"first_{column}"),
        F.col("_sum").alias(f"{column}_sum"),
    )

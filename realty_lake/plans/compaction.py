"""Merges the small files that increments leave in a zone's partitions, in place.

A partition is rewritten when its current rows fit one file but lie in several, or when
small files hold a good part of a larger one.  So new small files gather until they are
worth a rewrite, and what has been compacted is left alone until more rows come.
Rewriting also drops rows of replaced deliveries.

The merged rows are first written beside the zone and counted; then they replace their
partitions through :func:`realty_lake.streaming.upserts.overwrite_partitions`.  After a
stop at any point readers see either the old rows or the new ones, which are the same, and
the next run of the zone finishes the replacement.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.plans.incremental import ZoneLayout, current_stored_rows, read_log
from realty_lake.streaming.upserts import FILE_CHUNK, ensure_table, overwrite_partitions
from realty_lake.workspace import materialize

TARGET_BYTES = 128 << 20
#: Small files are merged once they hold this share of a partition that needs several files.
WORTH_SHARE = 0.25


class RowCountError(RuntimeError):
    """Raised when a partition would have other rows after compaction than before."""


@dataclass(frozen=True)
class Compaction:
    """(part_value, n_rows, files_before, files_after) of each partition with current rows, and the
    number of partitions rewritten."""

    partitions: DataFrame
    n_rewritten: int


def _folder() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)/[^/]*$", 1)


def _file_sizes(spark: SparkSession, zone_root: str, target: int) -> DataFrame:
    """Number and bytes of each partition folder's data files, in all and of the small ones."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .load(zone_root)
        .select(_folder().alias("folder"), "length")
    )
    small = F.when(F.col("length") < target / 2, F.col("length"))
    return files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes"),
        F.count(small).alias("n_small"), F.coalesce(F.sum(small), F.lit(0)).alias("small_bytes"),
    )


def _files_of_values(spark: SparkSession, zone_root: str, layout: ZoneLayout, value: Column) -> DataFrame:
    """Number of data files that hold rows of each partition value; several values may share a folder."""
    stored = spark.read.schema(layout.schema).parquet(zone_root)
    held = stored.select(value, F.col("_metadata.file_path").alias("file")).distinct()
    return held.groupBy(F.col("part_value").alias("_value")).agg(F.count(F.lit(1)).alias("n_files"))


def _new_files(target: int) -> Column:
    """Files that a partition is rewritten to; NULL to leave it alone.

    Merged files have between one and two target sizes, so better compression doesn't make them
    small again.
    """
    current_bytes = F.col("bytes") * F.col("n_rows") / F.col("n_stored")
    worth_it = (F.col("n_small") > 1) & (F.col("small_bytes") >= WORTH_SHARE * F.col("bytes"))
    several = F.least("n_files", F.greatest(F.lit(1), F.floor(current_bytes / target)))
    return F.when((F.col("n_files") > 1) & (current_bytes <= target), F.lit(1)).when(worth_it, several).cast("int")


def compact_zone(
    spark: SparkSession, zone_root: str, state_root: str, layout: ZoneLayout, target: int = TARGET_BYTES
) -> Compaction:
    """Merge small files of the zone that :func:`realty_lake.plans.incremental.apply_increment` keeps."""
    ensure_table(spark, zone_root, layout.schema, layout.partition)
    key, log = layout.partition, read_log(spark, state_root)
    stored = spark.read.schema(layout.schema).parquet(zone_root)
    in_folders = stored.withColumn("folder", _folder())
    value = F.col(layout.value or key).cast("string").alias("part_value")
    counts = current_stored_rows(in_folders, log).groupBy("folder", key).agg(F.count(F.lit(1)).alias("n_rows"))
    sizes = counts.join(in_folders.groupBy("folder").agg(F.count(F.lit(1)).alias("n_stored")), "folder")
    before = materialize(
        sizes.join(_file_sizes(spark, zone_root, target), "folder").withColumn("new_files", _new_files(target)), "partition-sizes"
    )
    files_before = materialize(_files_of_values(spark, zone_root, layout, value), "files-of-values")
    rewritten = before.where("new_files is not null").select(F.col(key).alias("rewritten"), "new_files", F.col("n_rows").alias("expected"))
    n_rewritten = rewritten.count()
    same_part = F.col(key).eqNullSafe(F.col("rewritten"))

    def check(staged: DataFrame) -> None:
        found = staged.groupBy(key).agg(F.count(F.lit(1)).alias("found"))
        wrong = rewritten.join(found, same_part, "left").where("found is null or found != expected").count()
        if wrong or found.count() != n_rewritten:
            raise RowCountError(f"{wrong} partitions of {zone_root} would change their number of rows")

    if n_rewritten:
        chunk = F.pmod(F.xxhash64("filepath", *stored.columns[:1]), F.col("new_files")).cast("int")
        merged = current_stored_rows(stored, log).join(rewritten, same_part).withColumn(FILE_CHUNK, chunk)
        overwrite_partitions(merged.select(*layout.schema.fieldNames(), FILE_CHUNK), zone_root, key, check)
    report = current_stored_rows(spark.read.schema(layout.schema).parquet(zone_root), log).groupBy(value).agg(F.count(F.lit(1)).alias("n_rows"))
    for name, files in (("files_before", files_before), ("files_after", _files_of_values(spark, zone_root, layout, value))):
        report = report.join(files.withColumnRenamed("n_files", name), F.col("part_value").eqNullSafe(F.col("_value"))).drop("_value")
    return Compaction(materialize(report.select("part_value", "n_rows", "files_before", "files_after"), "compaction"), n_rewritten)

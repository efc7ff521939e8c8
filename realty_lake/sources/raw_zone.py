"""The raw zone: headed CSV files, one per delivered batch, all fields text.

Writing: Spark's CSV writer cannot choose file names, but a raw file's name is
its batch stamp and the trusted zone keeps it as lineage.  So each CSV line is
built by native expressions on the executors, rows are hash-partitioned by
target file, and every task streams its files to storage itself (through
Arrow's file-system layer, so local disk, HDFS, S3 and GCS all work).  A file
is written under a hidden temporary name and moved into place when complete,
so readers never see half a file, and a retried task simply rewrites it.

Reading: every ``*.csv`` under the root, flat files and ``batch=`` folders
alike, as text columns and with the file URI recorded on the scan.  Each file's
own header says which column a field belongs to, so files may order their
columns differently and bring columns that others lack.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realty_lake.schemas import ADDED_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, all_strings
from realty_lake.workspace import materialize, qualified

MANIFEST_SCHEMA = "file string, n_rows bigint"
_LINE_OPTIONS = {
    "escape": '"', "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_field(c: Column) -> Column:
    """One CSV field: quoted (quotes doubled) when it holds a quote, comma, line break
    or outer white space; NULL becomes an empty field."""
    needs_quotes = c.rlike(r'[",\r\n]') | c.rlike(r"^\s") | c.rlike(r"\s$")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))


def csv_line(columns: Sequence[str]) -> Column:
    """A whole CSV line (without line feed) from string columns.

    Fields are quoted as by :func:`csv_field`, except that outer white space alone, which
    readers of the zone keep, needs no quotes.  One writer for the line takes a fraction of
    the time of separate rules for each field.
    """
    return F.to_csv(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]), _LINE_OPTIONS)


def csv_header(columns: Sequence[str]) -> str:
    """Header line; the row index column is written under a blank name."""
    return ",".join("" if c == "_c0" else c for c in columns)


def arrow_filesystem(root: str):
    """An Arrow file system and base path for a Hadoop-style URI or local path."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        path = "/" + root[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), path.rstrip("/")
    if root.startswith(("s3a://", "s3n://")):
        root = "s3://" + root.split("://", 1)[1]
    if "://" not in root:
        return pafs.LocalFileSystem(), root.rstrip("/")
    filesystem, path = pafs.FileSystem.from_uri(root)
    return filesystem, path.rstrip("/")


def _file_writer(root: str, header: str | None):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        filesystem, base = arrow_filesystem(root)
        written: list[tuple[str, int]] = []
        state = {"name": None, "stream": None, "tmp": None, "n": 0}

        def finish():
            if state["stream"] is None:
                return
            state["stream"].close()
            filesystem.move(state["tmp"], f"{base}/{state['name']}")
            written.append((state["name"], state["n"]))
            state.update(name=None, stream=None, tmp=None, n=0)

        def start(name: str):
            folder, _, leaf = f"{base}/{name}".rpartition("/")
            filesystem.create_dir(folder, recursive=True)
            state["tmp"] = f"{folder}/.{leaf}.{uuid.uuid4().hex}.tmp"
            state["stream"] = filesystem.open_output_stream(state["tmp"])
            if header is not None:
                state["stream"].write((header + "\n").encode("utf-8"))
            state["name"] = name

        for batch in batches:
            if not batch.num_rows:
                continue
            runs, lines, lo = pc.run_end_encode(batch.column("file")), batch.column("line"), 0
            for name, hi in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if state["stream"] is None or name != state["name"]:
                    finish()
                    start(name)
                one_list = pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), lines.slice(lo, hi - lo))
                state["stream"].write(pc.binary_join(one_list, "\n")[0].as_buffer())
                state["stream"].write(b"\n")
                state["n"] += hi - lo
                lo = hi
        finish()
        names, counts = zip(*written) if written else ((), ())
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(counts, pa.int64())], names=["file", "n_rows"])

    return write


def write_csv_files(rows: DataFrame, root: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Write one headed CSV file per distinct ``file`` value at ``<root>/<file>``.

    ``rows`` holds a ``file`` column (path relative to ``root``) and the
    ``columns`` to write.  An existing file of the same name is replaced whole;
    other files are untouched.  Rows of a file are ordered by ``_c0`` read as a
    number.  Returns the lazy manifest (file, n_rows); writing happens when it
    is evaluated, e.g. by :func:`land_files`.
    """
    order = F.col("_c0").try_cast("bigint") if "_c0" in columns else F.lit(0)
    return _write_lines(rows.select("file", csv_line(columns).alias("line"), order.alias("place")), root, csv_header(columns))


def _write_lines(lines: DataFrame, root: str, header: str | None) -> DataFrame:
    """Write (file, line, place) as files with their lines by place; the lazy manifest."""
    prepared = lines.repartition(F.col("file")).sortWithinPartitions("file", "place").select("file", "line")
    return prepared.mapInArrow(_file_writer(root, header), MANIFEST_SCHEMA)


def land_files(rows: DataFrame, root: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Run :func:`write_csv_files` now; return its manifest, stored as a table of this run.

    Storing the manifest (instead of caching or checkpointing the lazy one)
    makes the file writes happen exactly once, in a single job.  The root is
    created even when there is nothing to land, so the zone can be read.
    """
    filesystem, base = arrow_filesystem(root)
    filesystem.create_dir(base, recursive=True)
    return materialize(write_csv_files(rows, root, columns), "landing-manifest")


def _scan_files(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every CSV file's rows by position, without its header, and ``filepath``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
        .withColumn("filepath", F.col("_metadata.file_path"))
    )


def _header_reader(root: str):
    known = {c.lower(): c for c in RAW_COLUMNS} | {"": "_c0"}

    def header(stream) -> list[str]:
        names = next(csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")), [])
        return [known.get(n.strip().lower(), n.strip()) for n in names]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = arrow_filesystem(root)
        for files in batches:
            names, columns = files["path"].str.slice(len(root)), []
            for name in names:
                with filesystem.open_input_stream(base + name) as stream:
                    columns.append(header(stream))
            yield pd.DataFrame({"filepath": files["filepath"], "file": names.str.lstrip("/"), "columns": columns, "n_bytes": files["length"]})

    return read


def read_headers(spark: SparkSession, root: str) -> DataFrame:
    """(filepath, file, columns, n_bytes) of every CSV under ``root``; tasks read only the start of each file.

    ``filepath`` is the file's URI and ``file`` its path relative to ``root``.
    A blank name is the row index ``_c0``, and the lake's own columns are found in any case.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path", F.col("_metadata.file_path").alias("filepath"), "length")
    )
    return files.mapInPandas(_header_reader(qualified(spark, root.rstrip("/"))), "filepath string, file string, columns array<string>, n_bytes bigint")


def _extra_names(headers: DataFrame) -> list[str]:
    """Columns beyond the lake's own, in alphabetical order; names that differ in case only are one."""
    own = [c.lower() for c in [*RAW_COLUMNS, *ADDED_COLUMNS]]
    name = F.explode("columns").alias("name")
    extra = headers.select(name).groupBy(F.lower("name").alias("key")).agg(F.min("name").alias("name"))
    return [r.name for r in extra.where(~F.col("key").isin(own)).orderBy("key").collect()]


def read_fields(spark: SparkSession, root: str, headers: DataFrame) -> DataFrame:
    """(filepath, fields): every CSV row's fields by position, as many as the longest of ``headers`` has."""
    width = headers.agg(F.max(F.size("columns"))).first()[0]
    by_position = _scan_files(spark, root, all_strings([f"_{i}" for i in range(max(width or 0, 1))]))
    return by_position.select("filepath", F.array(*[F.col(c) for c in by_position.columns if c != "filepath"]).alias("fields"))


def rewrite_files(rows: DataFrame, root: str) -> DataFrame:
    """Replace files by ``rows``: (file, columns, place, fields), each file with its own columns.

    ``file`` and ``columns`` are those of :func:`read_headers`; rows are ordered by ``place``.
    The new lines are stored first, so files may be rewritten from their own rows.  Returns
    the manifest (file, n_rows).
    """
    line = F.array_join(F.transform(F.slice("fields", 1, F.size("columns")), csv_field), ",")
    # A blank line would be no row.
    lines = rows.select("file", "place", F.when(line == "", '""').otherwise(line).alias("line"))
    header = F.array_join(F.transform("columns", lambda c: csv_field(F.when(c != "_c0", c))), ",")
    headers = rows.groupBy("file").agg(F.first("columns").alias("columns")).select("file", F.lit(-1).cast("bigint").alias("place"), header.alias("line"))
    stored = materialize(lines.unionByName(headers), "rewritten-lines")
    written = materialize(_write_lines(stored, root, None), "rewriting-manifest")
    return written.withColumn("n_rows", F.col("n_rows") - 1)


@dataclass(frozen=True)
class RawZone:
    """The rows of a raw zone, the files left out because they lack a needed column, and the size of all."""

    rows: DataFrame
    rejected: DataFrame
    n_bytes: int


REJECTED_SCHEMA = "filepath string, missing array<string>"


def read_raw_zone(spark: SparkSession, root: str, needed: Sequence[str] = ()) -> RawZone:
    """Read every headed CSV under ``root`` by its own header.

    ``rows`` has the lake's raw columns, then any further column that some file
    has, then ``filepath``, the file's URI.  A column that a file lacks is NULL
    in its rows; a file that lacks one of ``needed`` is listed instead of read.
    Of a name that a header repeats the first place counts, and columns named
    like those that the trusted and analytic zones add are left out.

    Both layouts are read (flat ``<stamp>.csv`` files and ``batch=<stamp>/``
    folders) because partition discovery is off.  Quoted fields may hold
    commas, doubled quotes and line feeds; outer white space is kept.  Short
    rows give NULLs and fields beyond the header are dropped.  Duplicates are kept; files
    of no bytes hold nothing.

    Files that all have the usual header are scanned directly.  Else each row
    meets its file's column places in a join with one row per file.
    """
    headers = read_headers(spark, root)
    layouts = headers.groupBy("columns").agg(F.sum("n_bytes").alias("n_bytes")).limit(2).collect()
    if [r.columns for r in layouts] in ([], [RAW_COLUMNS]):
        return RawZone(_scan_files(spark, root, RAW_SCHEMA), spark.createDataFrame([], REJECTED_SCHEMA), sum(r.n_bytes for r in layouts))
    headers = materialize(headers, "raw-headers")
    n_bytes = headers.agg(F.sum("n_bytes")).first()[0]
    missing = F.array_except(F.array(*map(F.lit, needed)), "columns") if needed else F.array().cast("array<string>")
    files = headers.withColumn("missing", missing)
    usable = files.where(F.size("missing") == 0)
    names = [*RAW_COLUMNS, *_extra_names(usable)]
    places = F.transform(
        F.array(*map(F.lit, names)),
        lambda name: F.array_position(F.transform("columns", lambda c: F.lower(c)), F.lower(name)).cast("int") - 1,
    )
    placed = read_fields(spark, root, headers).join(usable.select("filepath", places.alias("places")), "filepath")
    rows = placed.select(*[F.get("fields", F.col("places")[i]).alias(name) for i, name in enumerate(names)], "filepath")
    return RawZone(rows, files.where(F.size("missing") > 0).select("filepath", "missing"), n_bytes)


def scan_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every file under ``root``; see :func:`read_raw_zone`."""
    return read_raw_zone(spark, root).rows

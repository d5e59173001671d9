"""Readers for storage listings delivered as text files, and a scanner of stored files.

Each reader returns a listing with the columns ``file_link``, ``file_size``
and ``file_md5`` (plus the feed's own text columns), ready for the
reconciliation plans.  Listings are Latin-2 text with ``\\n`` line ends.

Spark's text source keeps the raw bytes of each line, so Latin-2 is decoded
with expressions: the bytes are read as ISO-8859-1 (one character per byte)
and the upper 96 code points are translated to their Latin-2 characters.
Headers and footers are dropped by line number within each file.  Line
numbers come from the position of a line inside its file split plus the
line counts of the earlier splits of the same file.  Both come from a
summary with one row per split, which is measured and broadcast to the
tasks reading the lines, so the lines themselves are never shuffled and
the files may be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfmark.operators.sized import broadcast_if_small
from shelfmark.session import ensure_checkpoint_dir

# ISO-8859-2 characters for the bytes 0xA0-0xFF, derived from the standard codec.
_UPPER_BYTES = bytes(range(0xA0, 0x100))
LATIN1_UPPER = _UPPER_BYTES.decode("latin-1")
LATIN2_UPPER = _UPPER_BYTES.decode("iso8859_2")


def decode_latin2(raw: Column) -> Column:
    """Text of Latin-2 encoded bytes."""
    return F.translate(F.decode(raw, "ISO-8859-1"), LATIN1_UPPER, LATIN2_UPPER)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, lines_in_file, line): every line of every file, decoded, numbered from 1."""
    ensure_checkpoint_dir(spark)
    # Written once, since a second reading may split the files elsewhere.
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_order"),
        decode_latin2(F.col("value").cast("binary")).alias("line")).checkpoint()
    # A split's lines are read in order by one task and get consecutive ids, so
    # a line's position in its split is its id minus the split's first id.
    per_block = raw.groupBy("file", "block").agg(F.min("_order").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    # One row per split: the lines of all earlier splits of the file.
    by_file = Window.partitionBy("file")
    per_block = per_block.select(
        "file", "block", "_first",
        (F.sum("_n").over(by_file.orderBy("block")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(by_file).alias("lines_in_file"))
    return (raw.join(broadcast_if_small(per_block), on=["file", "block"])
            .select("file", (F.col("_before") + F.col("_order") - F.col("_first") + 1)
                    .alias("line_no"), "lines_in_file", "line"))


def _body(spark: SparkSession, path: str, head: int, tail: int) -> DataFrame:
    lines = numbered_lines(spark, path)
    return lines.filter((F.col("line_no") > head)
                        & (F.col("line_no") <= F.col("lines_in_file") - tail))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``size, path, checksum-tool output`` lines (a ``find ... md5sum`` dump).

    The checksum column keeps its first 32 characters, the checksum itself.
    """
    lines = (spark.read.text(path).select(decode_latin2(F.col("value").cast("binary")).alias("line"))
             .filter(F.col("line") != ""))
    parts = F.split(F.col("line"), "\t", 3)
    return lines.select(F.get(parts, 1).alias("file_link"),
                        F.expr("try_cast(trim(get(split(line, '\\t', 3), 0)) AS BIGINT)")
                        .alias("file_size"),
                        F.substring(F.get(parts, 2), 1, 32).alias("file_md5"))


def read_fixed_width(spark: SparkSession, path: str, fields: Sequence[tuple[str, int, int | None]],
                     head: int, tail: int) -> DataFrame:
    """Fixed-width text: ``fields`` are (name, 1-based start, length or None for the rest).

    Values are trimmed of spaces; ``head`` and ``tail`` lines of every file are dropped.
    """
    lines = _body(spark, path, head, tail)
    cols = [F.trim(F.substring(F.col("line"), start, length if length else 1 << 30)).alias(name)
            for name, start, length in fields]
    return lines.select(*cols)


MIRROR_LAYOUT = [("file_size", 1, 11), ("file_date", 12, 11), ("file_time", 23, 6),
                 ("file_link", 29, None)]
ARCHIVE_LAYOUT = [("file_date", 1, 10), ("file_time", 12, 8), ("file_attr", 21, 5),
                  ("file_size", 27, 12), ("file_link", 54, None)]


def read_mirror_listing(spark: SparkSession, path: str, root_folder: str,
                        head: int = 3, tail: int = 2) -> DataFrame:
    """A mirror's fixed-width listing; the mirror's root folder becomes ``/pub/``."""
    rows = read_fixed_width(spark, path, MIRROR_LAYOUT, head, tail)
    link = F.replace(F.col("file_link"), F.lit(root_folder.rstrip("/") + "/"), F.lit("/pub/"))
    return rows.select(link.alias("file_link"),
                       F.expr("try_cast(file_size AS BIGINT)").alias("file_size"),
                       F.lit(None).cast("string").alias("file_md5"), "file_date", "file_time")


def read_archive_listing(spark: SparkSession, path: str, head: int = 4, tail: int = 2) -> DataFrame:
    """An archive's fixed-width listing under ``/nvg/``; directories (``D....``) are dropped."""
    rows = read_fixed_width(spark, path, ARCHIVE_LAYOUT, head, tail)
    link = F.concat(F.lit("/nvg/"), F.replace(F.col("file_link"), F.lit("\r"), F.lit("")))
    return (rows.filter(F.col("file_attr").isNull() | (F.col("file_attr") != "D...."))
            .select(link.alias("file_link"),
                    F.expr("try_cast(file_size AS BIGINT)").alias("file_size"),
                    F.lit(None).cast("string").alias("file_md5"), "file_date", "file_time",
                    "file_attr"))


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def scan_files(spark: SparkSession, root: str, prefix: str = "/cat/") -> DataFrame:
    """Size, catalogue path and MD5 of every file below ``root``.

    A file's path below ``root`` is put after ``prefix``.  The binary file
    source reads each file in one task, so the scan spreads over as many
    tasks as there are files, and only the digest leaves the task.  Spark's
    file sources skip zero-length files, so empty files are not listed.
    """
    base = _qualified(spark, root) + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    relative = F.substring(F.col("path"), len(base) + 1, 1 << 30)
    return files.select(F.concat(F.lit(prefix.rstrip("/") + "/"), relative).alias("file_link"),
                        F.col("length").alias("file_size"),
                        F.md5(F.col("content")).alias("file_md5"))

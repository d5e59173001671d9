"""Reading the data rows of a SQL dump into typed tables.

A catalogue is also published as a MySQL dump.  Its data sits in
``INSERT INTO `table` VALUES`` statements whose tuples stand one per line,
for example ``(12,'It\\'s',NULL),``; everything else (DDL, comments, locks)
is skipped.  Strings use MySQL backslash escapes.

The dump is read as text and split across tasks like any file.  A tuple line
belongs to the latest ``INSERT INTO`` line above it.  Inside one file split
the lines arrive in file order, so each task fills the table name forward
over its own lines; the name that enters a split from earlier splits comes
from a per-split summary (one row per split, about 800,000 rows for 100 TB
read in 128 MB splits).  That summary is written to the checkpoint folder,
measured and broadcast when it is under a size limit, so the dump's lines
are not shuffled.  Fields are cut with a quote-aware pattern,
unescaped and cast to the declared schema; a tuple with the wrong number of
fields fails the job with the table's name.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from shelfmark.operators.sized import BROADCAST_LIMIT, broadcast_if_small
from shelfmark.session import ensure_checkpoint_dir

# `INSERT INTO name` (any case, optional backticks) at the start of a line.
INSERT_HEADER = r"^\s*(?i:insert\s+into)\s+`?([A-Za-z0-9_$]+)`?"
# A string with backslash escapes.  It repeats once per escape, not per character, and never
# backtracks, so long strings do not deepen the regex engine's recursion.
ESCAPED = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
# The same where a doubled quote stands for one quote too.
DOUBLED = r"'[^'\\]*+(?:(?:\\.|'')[^'\\]*+)*+'"
# What opens a statement's list of tuples, on the same line or the next ones.
OPENING = INSERT_HEADER + r"\s*(?:\([^()']*\)\s*)?(?i:values)\s*"


def field_pattern(quoted: str) -> str:
    """One field of a tuple: a string of the form ``quoted``, or a bare word."""
    return rf"\s*{quoted}\s*|[^,']+"


def tuple_pattern(quoted: str) -> str:
    """A tuple in brackets whose strings have the form ``quoted``."""
    value = rf"\s*(?:{quoted}|[^'(),;\s][^'(),;]*+)\s*"
    return rf"\({value}(?:,{value})*+\)"


TUPLE = tuple_pattern(ESCAPED)
# A line of nothing but tuples, once each of them is replaced by \x01 and white space is gone.
ONLY_TUPLES = "\\A,?\x01(?:,\x01)*+[,;]?\\z"
# Escapes other than the escaped backslash.  Before any further character a backslash means nothing.
PLAIN_ESCAPES = [("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\", "")]
# MySQL has more: the doubled quote, and three for characters that do not print.
ESCAPES = [("''", "'"), ("\\0", "\x00"), ("\\Z", "\x1a"), ("\\b", "\b"), *PLAIN_ESCAPES]

# Lines whose statement is found together; only the last statement of each block goes further.
LINES_PER_BLOCK = 100_000

_LINE_SCHEMA = StructType([
    StructField("file", StringType()), StructField("block", LongType()),
    StructField("_order", LongType()), StructField("line", StringType()),
    StructField("header", StringType()), StructField("local_table", StringType())])


def _fill_tables(batches: Iterator) -> Iterator:
    """Carry the latest header's table name down the lines of each file split.

    A split's lines may span several batches, so the last name seen in each
    split is kept from one batch to the next.
    """
    carried: dict[str, str] = {}
    for pdf in batches:
        key = pdf["file"] + "@" + pdf["block"].astype(str)
        filled = pdf["header"].groupby(key, sort=False).ffill()
        filled = filled.where(filled.notna(), key.map(carried))
        pdf["local_table"] = filled
        carried.update(filled.groupby(key, sort=False).last().dropna().to_dict())
        yield pdf


def dump_lines(spark: SparkSession, path: str,
               broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """(file, _order, table, line) for every line; ``table`` is NULL above a file's first INSERT."""
    ensure_checkpoint_dir(spark)
    # Written once, since a second reading may split the files elsewhere.
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line")).checkpoint()
    header = F.regexp_extract("line", INSERT_HEADER, 1)
    lines = raw.withColumn("header", F.when(header != "", header)) \
        .withColumn("local_table", F.lit(None).cast("string"))
    lines = lines.mapInPandas(_fill_tables, _LINE_SCHEMA)
    # Per split: the last header in it; per file, the table entering each split.
    # One partial aggregate lists every split with its last header (NULL if none).
    splits = raw.groupBy("file", "block").agg(
        F.max_by(header, F.when(header != "", F.col("_order"))).alias("last_table"))
    earlier = Window.partitionBy("file").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    entering = splits.select("file", "block",
                             F.last("last_table", ignorenulls=True).over(earlier)
                             .alias("entering_table"))
    # One row per split: written, measured and broadcast when it fits.
    entering = broadcast_if_small(entering, broadcast_limit)
    return (lines.join(entering, ["file", "block"])
            .select("file", "_order",
                    F.coalesce("local_table", "entering_table").alias("table"), "line"))


def unescape(quoted: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    """The text of a quoted string literal (quotes included in the input)."""
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    # Escaped backslashes split the text first, so "\\n" stays a backslash and an n.
    pieces = F.split(inner, r"\\\\")

    def plain(piece: Column) -> Column:
        for escaped, char in escapes:
            piece = F.replace(piece, F.lit(escaped), F.lit(char))
        return piece

    return F.array_join(F.transform(pieces, plain), "\\")


def _value(token: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    return (F.when(token == "NULL", F.lit(None).cast("string"))
            .when(token.startswith("'"), unescape(token, escapes))
            .otherwise(token))


def dump_statements(spark: SparkSession, path: str, tables,
                    broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """(table, line, tuples): the raw field texts of each line's tuples, for the named tables.

    ``tuples`` is null where a line holds anything else, such as a string that never ends.
    """
    pattern = tuple_pattern(DOUBLED)
    marked = F.regexp_replace(F.regexp_replace("body", pattern, "\x01"), r"\s+", "")
    return (dump_lines(spark, path, broadcast_limit).filter(F.col("table").isin(*tables))
            .withColumn("body", F.regexp_replace("line", OPENING, ""))
            .filter(F.col("body").rlike(r"^\s*,?\s*\("))
            .select("table", "line", F.when(marked.rlike(ONLY_TUPLES), F.transform(
                F.regexp_extract_all("body", F.lit(pattern), F.lit(0)), lambda row: _fields(row, DOUBLED)))
                .alias("tuples")))


def dump_tuples(statements: DataFrame) -> DataFrame:
    """(table, fields) of every tuple; a line that can't be read fails the job."""
    read = F.coalesce("tuples", F.raise_error(F.concat(
        F.lit("table "), "table", F.lit(": a line of the dump can't be read: "), F.substring("line", 1, 200))))
    return statements.select("table", F.explode(read).alias("fields"))


def _fields(row: Column, quoted: str = ESCAPED) -> Column:
    """The field texts of one tuple in brackets."""
    return F.regexp_extract_all(F.substring(row, F.lit(2), F.length(row) - 2), F.lit(field_pattern(quoted)), F.lit(0))


def statement_lines(lines: DataFrame) -> DataFrame:
    """(line_no, table_name, body, readable): the lines of a dump that belong to INSERT statements.

    ``lines`` has (line_no, text).  ``body`` is the line without the words that open
    a statement, ``readable`` tells whether it holds tuples and nothing else.  Empty
    lines are left out.  Within a block of line numbers a window finds the statement
    of each line; across blocks, one over a row per block does.
    """
    table = F.regexp_extract("text", INSERT_HEADER, 1)
    opened = F.when(F.col("text").rlike(OPENING), table)
    marked = F.regexp_replace(F.regexp_replace("body", TUPLE, "\x01"), r"\s+", "")
    parsed = (lines.select("line_no", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"),
                           opened.alias("opened"), F.regexp_replace("text", OPENING, "").alias("body"))
              .withColumn("marked", marked)
              .withColumn("readable", F.col("marked").rlike(ONLY_TUPLES))
              # The statement that is open after the line: "" for none, null for no change.
              .withColumn("after", F.when((F.col("readable") | (F.col("marked") == ";"))
                                          & F.col("marked").endswith(";"), "").otherwise(F.col("opened"))))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entering = (parsed.groupBy("block")
                .agg(F.max_by("after", F.when(F.col("after").isNotNull(), F.col("line_no"))).alias("last"))
                .select("block", F.last("last", ignorenulls=True).over(before).alias("entering")))
    above = Window.partitionBy("block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce("opened", F.last("after", ignorenulls=True).over(above), "entering")
    return (parsed.join(entering, "block").withColumn("table_name", inside)
            .filter("table_name != '' and marked not in ('', ',', ';')")
            .select("line_no", "table_name", "body", "readable"))


def statement_rows(lines: DataFrame) -> DataFrame:
    """(line_no, tuple_no, table_name, fields): the tuples of readable ``statement_lines``."""
    return (lines.filter("readable")
            .select("line_no", "table_name", F.posexplode(F.regexp_extract_all("body", F.lit(TUPLE), 0)))
            .select("line_no", (F.col("pos") + 1).alias("tuple_no"), "table_name",
                    F.transform(_fields(F.col("col")), lambda x: _value(F.trim(x), PLAIN_ESCAPES)).alias("fields")))


def unquoted(fields: Column) -> Column:
    """The values of a tuple's raw field texts."""
    return F.transform(fields, lambda field: _value(F.trim(field)))


def typed_rows(tuples: DataFrame, name: str, schema: StructType) -> DataFrame:
    """The tuples of one table, as values, in rows of its schema; a wrong field count fails the job."""
    width = len(schema.fields)
    checked = F.when(F.size("fields") == width, F.col("fields")).otherwise(
        F.raise_error(F.concat(F.lit(f"table {name}: a tuple has "),
                               F.size("fields").cast("string"),
                               F.lit(f" fields, declared {width}"))))
    rows = tuples.filter(F.col("table") == name).select(checked.alias("fields"))
    return rows.select(*[F.get("fields", i).cast(field.dataType).alias(field.name)
                         for i, field in enumerate(schema.fields)])


def read_dump_rows(spark: SparkSession, path: str, schemas: Mapping[str, StructType],
                   broadcast_limit: int = BROADCAST_LIMIT) -> dict[str, DataFrame]:
    """The rows of every table in ``schemas`` found in the dump at ``path``.

    Tables of the dump that are not in ``schemas`` are skipped; a table with
    no rows in the dump comes back empty.  Each returned table reads the dump
    again; to load many tables, stage ``dump_statements`` once instead.
    """
    if not schemas:
        return {}
    tuples = dump_tuples(dump_statements(spark, path, list(schemas), broadcast_limit)) \
        .withColumn("fields", unquoted(F.col("fields")))
    return {name: typed_rows(tuples, name, schema) for name, schema in schemas.items()}

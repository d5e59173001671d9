"""Publishing the catalogue as SQL text that any database can load, and reading it again.

An export is a folder of text files, to be run in the order of their names: table
definitions with primary keys, the data in INSERT statements of at most 1,000
rows, and the foreign keys.  Statements use standard SQL only: text stands in
single quotes with each quote inside doubled, and a backslash or line break is itself.

A line break in a text looks like the end of a line, so each INSERT statement is followed by
a comment that no text contains (it is drawn anew for each export).  Spark splits the
files there when it reads them again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, ShortType, StringType, StructType
from pyspark.sql.window import Window

from shelfmark.operators.sized import broadcast_if_small
from shelfmark.plans.parallel import build_all, union_all
from shelfmark.sources.catalog import Catalog
from shelfmark.sources.dumps import INSERT_HEADER, OPENING, field_pattern, tuple_pattern

ROWS_PER_STATEMENT = 1000

# Statements that one task sorts and writes.
STATEMENTS_PER_TASK = 200

DEFINITIONS, DATA, FOREIGN_KEYS, STATEMENT_END = "1_definitions", "2_data", "3_foreign_keys", "statement_end"

QUOTED = r"'[^']*+(?:''[^']*+)*+'"


def row_text(schema: StructType) -> Column:
    """A row as it stands in an INSERT statement."""
    def value(name: str, is_text: bool) -> Column:
        own = F.col(name).cast("string")
        if is_text:
            own = F.concat(F.lit("'"), F.replace(own, F.lit("'"), F.lit("''")), F.lit("'"))
        return F.coalesce(own, F.lit("NULL"))

    return F.concat(F.lit("("), F.concat_ws(",", *(value(f.name, isinstance(f.dataType, StringType)) for f in schema)),
                    F.lit(")"))


def unnumbered_rows(table: DataFrame) -> DataFrame:
    """(row_values, part, place) of every row of a table; write it before ``part_starts`` reads it.

    ``place`` grows within a part.
    """
    return table.select(row_text(table.schema).alias("row_values"), F.spark_partition_id().alias("part"),
                        F.monotonically_increasing_id().alias("place"))


def part_starts(rows: DataFrame) -> DataFrame:
    """(table_name, part, shift, table_rows): ``place + shift`` is the number of a row in its table, from 0.

    Counts per part tell where each part begins in its table, so that full statements
    need no sort of all rows.
    """
    table = Window.partitionBy("table_name")
    return broadcast_if_small(
        rows.groupBy("table_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .select("table_name", "part", (F.sum("n").over(table.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                F.sum("n").over(table).alias("table_rows")))


def statement_rows(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """(table_name, batch_no, row_values): the statement of each row, from 1 in each table."""
    return rows.join(parts, ["table_name", "part"]).select(
        "table_name", (F.floor((F.col("place") + F.col("shift")) / ROWS_PER_STATEMENT) + 1).alias("batch_no"),
        "row_values")


def statement_lines(rows: DataFrame, parts: DataFrame, table: str, table_rows: int, opening: str, end: str) -> DataFrame:
    """The rows of a table as lines of text, those of a statement one after the other.

    The first line of a statement begins with ``opening``, the last one ends with ``end``.
    More rows make more tasks, not larger ones: each sorts the rows of some whole statements.
    """
    number = F.col("place") + F.col("shift")
    in_statement = number % ROWS_PER_STATEMENT
    is_last = (in_statement == ROWS_PER_STATEMENT - 1) | (number == table_rows - 1)
    lines = rows.filter(F.col("table_name") == table).join(parts, ["table_name", "part"]).select(
        number.alias("number"), F.concat(F.when(in_statement == 0, opening).otherwise(""), "row_values",
                                         F.when(is_last, end).otherwise(",")).alias("value"))
    per_task = STATEMENTS_PER_TASK * ROWS_PER_STATEMENT
    return (lines.repartitionById(max(1, -(-table_rows // per_task)), F.floor(F.col("number") / per_task).cast("int"))
            .sortWithinPartitions("number").select("value"))


def definitions(cat: Catalog, keys: Mapping[str, Sequence[str]], tables: Sequence[str]) -> list[str]:
    """A CREATE TABLE statement for each table; text columns are as long as their longest value."""
    texts = {name: [f.name for f in cat[name].schema if isinstance(f.dataType, StringType)] for name in tables}
    lengths = {row["table_name"]: row["lengths"] for row in union_all([
        cat[name].agg(F.array(*(F.coalesce(F.max(F.length(column)), F.lit(0)) for column in texts[name]))
                      .cast("array<int>").alias("lengths")).withColumn("table_name", F.lit(name))
        for name in tables]).collect()}
    out = []
    for name in tables:
        longest = dict(zip(texts[name], lengths[name]))
        columns = []
        for field in cat[name].schema:
            kind = (f"VARCHAR({max(1, longest[field.name])})" if field.name in longest
                    else "BIGINT" if isinstance(field.dataType, LongType) else "SMALLINT")
            columns.append(f"  {field.name} {kind}" + " NOT NULL" * (field.name in keys.get(name, ())))
        if name in keys:
            columns.append(f"  PRIMARY KEY ({', '.join(keys[name])})")
        out.append(f"CREATE TABLE {name} (\n" + ",\n".join(columns) + "\n);")
    return out


def write_export(cat: Catalog, rows: DataFrame, parts: DataFrame, folder: str, tables: Sequence[str],
                 keys: Mapping[str, Sequence[str]],
                 links: Sequence[tuple[str, Sequence[str], str, Sequence[str]]]) -> None:
    """Write the files of an export; ``rows`` are the ``unnumbered_rows`` of all tables, ``parts`` their ``part_starts``.

    A database refuses those keys and foreign keys that the rows violate.
    """
    spark = cat.spark
    lines = lambda texts, name: spark.createDataFrame([(text,) for text in texts], "value string") \
        .coalesce(1).write.text(f"{folder}/{name}")
    mark = f"-- end of statement {uuid.uuid4().hex}"

    sizes = {row["table_name"]: row["table_rows"] for row in parts.select("table_name", "table_rows").distinct().collect()}

    def write_data(name: str) -> None:
        opening = f"INSERT INTO {name} ({', '.join(cat[name].columns)}) VALUES\n"
        statement_lines(rows, parts, name, sizes.get(name, 0), opening, f";\n{mark}") \
            .write.text(f"{folder}/{DATA}/table_name={name}")

    lines(definitions(cat, keys, tables), DEFINITIONS)
    build_all([lambda name=name: write_data(name) for name in tables])
    lines([f"ALTER TABLE {table} ADD FOREIGN KEY ({', '.join(columns)}) REFERENCES {target} ({', '.join(target_columns)});"
           for table, columns, target, target_columns in links], FOREIGN_KEYS)
    lines([mark], STATEMENT_END)


def read_export(spark: SparkSession, folder: str, tables: Sequence[str]) -> DataFrame:
    """(table, line, tuples) of the named tables in an export, like ``dump_statements``; values are plain text."""
    mark = spark.read.text(f"{folder}/{STATEMENT_END}").first()[0]
    body = F.regexp_replace("value", OPENING, "")
    value = lambda token: F.when(token != "NULL", F.when(token.startswith("'"), F.replace(
        F.substring(token, F.lit(2), F.length(token) - 2), F.lit("''"), F.lit("'"))).otherwise(token))
    fields = lambda row: F.transform(F.regexp_extract_all(
        F.substring(row, F.lit(2), F.length(row) - 2), F.lit(field_pattern(QUOTED)), F.lit(0)), value)
    return (spark.read.option("lineSep", f";\n{mark}\n").text(f"{folder}/{DATA}")
            .withColumn("table", F.regexp_extract("value", INSERT_HEADER, 1)).filter(F.col("table").isin(*tables))
            .select("table", F.col("value").alias("line"), F.transform(
                F.regexp_extract_all(body, F.lit(tuple_pattern(QUOTED)), F.lit(0)), fields).alias("tuples")))

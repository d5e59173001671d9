"""Columns computed in Python from Arrow batches, and tables written once and read back."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.session import shared_dir

# Rows turned into Python objects together; Spark's batches may hold many long texts.
ROWS_AT_ONCE = 1000


def add_columns(table: DataFrame, inputs: Sequence[str], added: str,
                compute: Callable[..., Sequence[pa.Array]], spent: Sequence[str] = ()) -> DataFrame:
    """``table`` with the columns ``added`` (a DDL string) that ``compute`` makes of ``inputs``.

    ``compute`` gets one Arrow array for each input and returns one for each
    added column, for some rows at a time.  All other columns pass through untouched, except those
    named like an added one, which it replaces, and the inputs ``spent``, which end here.
    """
    new = StructType.fromDDL(added)
    kept = table.drop(*(name for name in new.names if name not in inputs))
    at = [kept.columns.index(name) for name in inputs]
    stay = [i for i, name in enumerate(kept.columns) if name not in {*new.names, *spent}]
    schema = StructType([kept.schema.fields[i] for i in stay] + new.fields)

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                made = compute(*(part.column(i) for i in at))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in stay), *made],
                                                 names=schema.names)

    return kept.mapInArrow(run, schema)


def set_aside(table: DataFrame, used: Sequence[str]) -> DataFrame:
    """The columns ``used`` of ``table``, and all others in ``row``, where no new column can replace them.

    Long texts are thus held once.
    """
    others = [F.col(f"`{name}`") for name in table.columns if name not in used]
    return table.select(F.struct(*(others or [F.lit(None).alias("none")])).alias("row"), *used)


def put_back(changed: DataFrame, table: DataFrame, used: Sequence[str]) -> DataFrame:
    """The columns of ``table`` from what became of ``set_aside(table, used)``."""
    return changed.select(*(F.col(name) if name in used else F.col("row")[name].alias(name)
                            for name in table.columns))


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder below the cluster's shared one."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new shared folder and read back.

    Later steps then start from files that outlive any executor.
    """
    folder = new_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)

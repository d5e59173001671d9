"""Build small catalogues from rows written in the test."""

from __future__ import annotations

from shelfmark.sources.catalog import Catalog
from shelfmark.sources.schemas import CATALOG_SCHEMAS, LIST_SCHEMAS

SCHEMAS = {**CATALOG_SCHEMAS, **LIST_SCHEMAS}


def frame(spark, table, rows):
    """A DataFrame of ``table`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[table]
    tuples = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(tuples, schema)


def catalog(spark, **tables):
    """A catalogue whose unnamed tables are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Catalog(spark, None, frames)

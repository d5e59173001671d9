"""Opening the catalogue: every table is read with its declared schema.

A catalogue location holds one Parquet dataset per table, named
``<table>.parquet``.  Before a table is read, the schemas in the footers of all
its files are compared with the declared one, so a renamed column or a changed
type fails the job with the table's name instead of silently reading NULLs.
Each path's footers are read once per Spark application; a table rewritten in
place with other columns while the application runs is not checked again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.sources.schemas import CATALOG_SCHEMAS, LIST_SCHEMAS


class CatalogSchemaError(ValueError):
    """A catalogue file does not have the declared columns or types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise when a declared column is missing or has another type."""
    present = {field.name: field.dataType for field in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(f"column {field.name} is {present[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise CatalogSchemaError(f"table {name}: " + "; ".join(problems))


# Footer schemas already read in this Spark application, by path.  Inferring
# a Parquet schema runs a Spark job; a job opening several tables, or a
# session running many jobs over one catalogue, checks each path once.
_FOOTERS: dict[tuple[str, str], list[StructType]] = {}

# Footers read at the same time.
FOOTER_THREADS = 16


def _files_by_footer(spark: SparkSession, path: str) -> list[str]:
    """One file for each different schema text among the footers of the data files at ``path``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    listed, files = root.getFileSystem(conf).listFiles(root, True), []
    while listed.hasNext():
        file = listed.next().getPath()
        if not file.getName().startswith(("_", ".")):
            files.append(file)

    def schema_text(file) -> str:
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, conf))
        try:
            return reader.getFooter().getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    if len(files) < 2:
        return [path]
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        return list({text: file.toString() for text, file in zip(pool.map(schema_text, files), files)}.values())


def footer_schemas(spark: SparkSession, path: str) -> list[StructType]:
    """The different schemas in the Parquet footers at ``path``, read once per application."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _FOOTERS:
        _FOOTERS[key] = [spark.read.parquet(file).schema for file in _files_by_footer(spark, path)]
    return _FOOTERS[key]


def read_table(spark: SparkSession, location: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema after checking the footers."""
    declared = schema or {**CATALOG_SCHEMAS, **LIST_SCHEMAS}[name]
    path = table_path(location, name)
    try:
        found = footer_schemas(spark, path)
    except Exception as exc:
        raise CatalogSchemaError(f"table {name}: cannot read {path}: {exc}") from exc
    for schema in found:
        check_schema(name, schema, declared)
    return spark.read.schema(declared).parquet(path)


class Catalog:
    """Lazily opened catalogue tables, addressed as ``cat.entries`` or ``cat["entries"]``."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.location is None:
                raise KeyError(name)
            self._tables[name] = read_table(self.spark, self.location, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A copy of this catalogue in which one table is replaced."""
        tables = dict(self._tables)
        tables[name] = df
        return Catalog(self.spark, self.location, tables)


def load_catalog(spark: SparkSession, location: str,
                 tables: Iterable[str] | None = None) -> Catalog:
    """Open a catalogue; the listed tables are checked eagerly, the rest on first use."""
    cat = Catalog(spark, location)
    for name in tables or ():
        cat[name]
    return cat

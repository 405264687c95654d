"""Reading registry tables with their declared schemas.

A registry snapshot is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Tables are always read with the
declared schema; ``verify=True`` also compares the stored column types with the
declaration and fails instead of letting the reader coerce them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.schema import SCHEMAS, TABLES
from casebook.sources.relational import RELATIONAL_TABLES, from_relational


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def verify_schema(spark: SparkSession, root: str, name: str) -> None:
    """Compare the schema stored in every file's footer with the declaration.

    Columns held in partition folders' names are text there and take their declared type.
    """
    path = table_path(root, name)
    try:
        in_files = spark.read.option("mergeSchema", True).option("recursiveFileLookup", True).parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: files differ in a column's type") from error
    in_folders = set(spark.read.parquet(path).columns) - set(in_files.names)
    stored_types = {f.name: f.dataType for f in in_files.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        found = stored_types.get(field.name)
        if field.name in in_folders:
            continue
        if found is None:
            problems.append(f"{field.name} missing")
        elif found != field.dataType:
            problems.append(f"{field.name} is {found.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """One registry table, read with its declared schema (never inferred)."""
    if verify:
        verify_schema(spark, root, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Registry(Mapping[str, DataFrame]):
    """A lazily read snapshot: ``db["request"]`` is the request table as a DataFrame."""

    def __init__(self, spark: SparkSession, root: str, verify: bool = False):
        self.spark = spark
        self.root = root
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.verify)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def read_jdbc_table(
    spark: SparkSession, url: str, name: str, partitions: int, properties: dict[str, str] | None = None
) -> DataFrame:
    """One database table read over JDBC in ``partitions`` parallel range reads on ``id``.
    The id bounds come from one small query."""
    props = dict(properties or {})
    name = f'"{name}"'  # "user" is a reserved word
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) bounds", properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, name, properties=props)
    return spark.read.jdbc(
        url,
        name,
        column="id",
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=partitions,
        properties=props,
    )


def load_registry_jdbc(
    spark: SparkSession, url: str, partitions: int, properties: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """The registry kept in a relational database, each of its tables read in parallel
    ranges and then brought into the snapshot's layout."""
    return from_relational(
        {name: read_jdbc_table(spark, url, name, partitions, properties) for name in RELATIONAL_TABLES}
    )


def load_registry(spark: SparkSession, root: str) -> Registry:
    """Every table of the snapshot at ``root``, each checked against its declaration."""
    db = Registry(spark, root, verify=True)
    for name in TABLES:
        db[name]
    return db


def registry_summary(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: stored rows (copies included), distinct ids, rows with a null reference."""
    from casebook.schema import reference_columns

    parts = []
    for name in TABLES:
        df = db[name]
        refs = reference_columns(name)
        null_ref = F.lit(False)
        for col in refs:
            null_ref = null_ref | F.col(col).isNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.countDistinct("id").alias("n_ids"),
                F.count(F.when(null_ref, 1)).alias("n_null_refs"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_ids", "n_null_refs")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

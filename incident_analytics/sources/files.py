"""File formats: CSV and text in, Parquet in and out, SQL over named views.

Paths are plain arguments; Spark resolves their scheme, so local folders,
HDFS and object stores all work the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.schemas import CSV_HEADER_NAMES
from incident_analytics.sources.quoted_csv import quoted_records
from incident_analytics.sources.versions import current_version, publish_version, read_version


def _canonical_header(name: str) -> str:
    trimmed = name.strip()
    return CSV_HEADER_NAMES.get(trimmed, trimmed)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """Read comma-separated text with a header row.

    With a ``schema``, every field is first read as text and then matched to
    the schema *by header name* (trimmed, original export headers mapped to
    the declared names) and converted with ``try_cast``, so a reordered file
    or one stray bad value never shifts or fails a column.  A column missing
    from the header raises an error that names it.  Codes declared as
    strings keep their leading zeros.  Quotes inside fields are doubled
    (``"a ""b"", c"``), hence ``escape='"'`` by default.  An empty field is NULL
    and a quoted empty one is empty text.  Without a schema the
    types are inferred, which costs an extra pass over the data.

    With a schema and ``multiLine``, quoted fields may hold line breaks, and
    files are still read in parallel (see ``quoted_csv``).
    """
    # Spark also turns text that equals ``nullValue`` into NULL, so this is a
    # character that no text file holds.
    opts = {"header": "true", "escape": '"', "mode": "PERMISSIVE", "nullValue": "\0"}
    opts.update(options)
    if schema is None:
        opts.setdefault("inferSchema", "true")
        return spark.read.options(**opts).csv(path)
    raw = spark.read.options(**opts).option("inferSchema", "false").csv(path)
    plain_quotes = opts["escape"] == '"' and opts["header"] == "true" and set(opts) <= {
        "header", "escape", "mode", "nullValue", "multiLine"}
    if opts.get("multiLine") == "true" and plain_quotes:
        columns = ", ".join(f"`{name.replace('`', '``')}` string" for name in raw.columns)
        parsed = F.from_csv("record", columns, opts | {"header": "false"})
        raw = quoted_records(spark, path).where("not is_first").select(parsed.alias("row")).select("row.*")
    renamed = raw.toDF(*[_canonical_header(c) for c in raw.columns])
    missing = [f.name for f in schema.fields if f.name not in renamed.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}; it has {', '.join(raw.columns)}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            c = F.trim(c).try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return renamed.select(*cols)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in a column named ``value``."""
    return spark.read.text(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan Parquet, with its stored schema or a declared one.  Of a table that
    is published in versions, the version in use is read."""
    if current_version(spark, path) is not None:
        return read_version(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                compression: str = "snappy") -> None:
    """Write unpartitioned Parquet, replacing earlier output by default.

    With ``overwrite`` Spark removes the earlier output before it writes.  With
    ``mode="version"`` the table is published as a new version instead: readers
    (``read_parquet``) always find a complete table, also after a write that
    stopped half way, and earlier versions are kept (see ``versions``).
    """
    if mode == "version":
        publish_version(df, path, compression)
        return
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], mode: str = "overwrite",
                 compression: str = "snappy", max_parallel: int = 8) -> None:
    """Write several independent tables, submitting their jobs concurrently.

    Spark schedules jobs from different threads side by side, so small
    tables are written while the large one still has tasks running, instead
    of each waiting for the cluster to drain.  ``tables`` maps output paths
    to DataFrames.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = [pool.submit(write_table, df, path, mode, compression)
                   for path, df in tables.items()]
        for f in futures:
            f.result()


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL in which each of the given names stands for a DataFrame.

    The statement refers to the tables by name, but no view is left in the
    session, and a view of the caller's keeps its name and contents.
    """
    views = {name: f"_{name}_{uuid.uuid4().hex}" for name in tables}
    for name, view in views.items():
        tables[name].createTempView(view)
    try:
        # A common table expression hides a view of the same name.
        named = ", ".join(f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items())
        return spark.sql(f"WITH {named} SELECT * FROM (\n{sql}\n)" if views else sql)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)

"""Review tables: a folder of Parquet tables, catalog tables or JDBC tables.

A *location* names a table in one of three ways:

* a path (it contains "/"): a Parquet table at that path;
* ``jdbc:<url>|<table>``: a JDBC table;
* anything else: a catalog table name.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemeter.operators.cleaning import clean_text, coerce_ratings, normalize_columns
from tastemeter.session import materialize
from tastemeter.sources import files


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return read_location(spark, table_path(folder, name))


def _jdbc(location: str):
    url, _, table = location[len("jdbc:"):].partition("|")
    return "jdbc:" + url, table


def id_ranges(key: str, low: int | None, high: int | None, parts: int) -> list[str]:
    """SQL conditions that share out the rows of a table; each row meets exactly one.

    The ids from ``low`` to ``high`` are cut into ranges of equal width.  The first and the last
    range are open, so rows that arrive meanwhile are not lost, and null ids go with the first.
    """
    if low is None or parts < 2 or high - low < 1:
        return ["1 = 1"]
    cuts = sorted({low + (high - low + 1) * i // parts for i in range(1, parts)} - {low})
    first, last = f"{key} < {cuts[0]} OR {key} IS NULL", f"{key} >= {cuts[-1]}"
    return [first, *[f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:])], last]


def read_location(spark: SparkSession, location: str, parts: int = 1, key: str = "id", **jdbc_options) -> DataFrame:
    """Read a table from a path, a JDBC location or the catalog.

    A database is asked for ``parts`` ranges of ``key`` at once, each over its own
    connection; other tables are divided by Spark itself.
    """
    if location.startswith("jdbc:"):
        url, table = _jdbc(location)
        whole = spark.read.jdbc(url, table, properties=jdbc_options or None)
        if parts < 2:
            return whole
        low, high = whole.agg(F.min(key), F.max(key)).first()
        return spark.read.jdbc(url, table, predicates=id_ranges(key, low, high, parts), properties=jdbc_options or None)
    if "/" in location:
        return spark.read.parquet(files.current(spark, location))
    return spark.table(location)


def read_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    """The table at ``location``, or None when it does not exist."""
    if "/" not in location and not location.startswith("jdbc:"):
        return spark.table(location) if spark.catalog.tableExists(location) else None
    try:
        df = read_location(spark, location)
        df.schema  # resolves the relation, raising when the table is absent
        return df
    except AnalysisException as error:
        # A path without files, or with none that hold rows, has no table yet.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    except Exception as error:  # JDBC drivers raise their own errors for absent tables
        if location.startswith("jdbc:") and re.search("not exist|n't exist|not found|no such table", str(error), re.I):
            return None
        raise


def append_table(df: DataFrame, location: str, **jdbc_options) -> None:
    """Append rows, creating the table when absent."""
    if location.startswith("jdbc:"):
        url, table = _jdbc(location)
        df.write.mode("append").jdbc(url, table, properties=jdbc_options or None)
    elif "/" in location:
        df.write.mode("append").parquet(location)
    else:
        df.write.mode("append").saveAsTable(location)


def replace_table(df: DataFrame, location: str, **jdbc_options) -> tuple[int, int]:
    """Reload a table with ``df``'s rows; returns the row counts before and after.

    ``df`` may be derived from the table itself.  All rows are written aside before the
    table changes, so a run that fails or stops leaves it as it was:

    * a Parquet folder is renamed, and the new one takes its name (see ``files``);
    * a catalog table is pointed to the new files;
    * a database table is truncated, which keeps its definition, and filled from rows
      that are stored in the session's checkpoint folder by then.

    The former files of a folder or catalog table are kept beside the new ones.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, location)
    before = 0 if existing is None else existing.count()
    if location.startswith("jdbc:"):
        url, table = _jdbc(location)
        (materialize(df).write.mode("overwrite").option("truncate", True)
         .jdbc(url, table, properties=jdbc_options or None))
    elif "/" in location:
        written = files.aside(location)
        df.write.parquet(written)
        files.put_in_place(spark, written, location)
    elif existing is None:
        df.write.saveAsTable(location)
    else:
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {location}").collect()}
        if "# Partition Information" in about:
            raise ValueError(f"{location} is partitioned; replace its partitions one by one")
        written = files.aside(about["Location"])
        df.write.format(about["Provider"]).save(written)
        spark.sql(f"ALTER TABLE {location} SET LOCATION '{written}'")
    return before, read_location(spark, location, **jdbc_options).count()


def clear_table(spark: SparkSession, location: str, **jdbc_options) -> tuple[int, int] | None:
    """Empty a table, keeping its definition; returns rows before and after, None if absent.

    Parquet and catalog tables are overwritten with zero rows of the same
    schema; JDBC tables are truncated, which keeps their definition.
    """
    df = read_if_exists(spark, location)
    if df is None:
        return None
    before = df.count()
    empty = spark.createDataFrame([], df.schema)
    if location.startswith("jdbc:"):
        url, table = _jdbc(location)
        (empty.write.mode("overwrite").option("truncate", True)
         .jdbc(url, table, properties=jdbc_options or None))
    elif "/" in location:
        empty.write.mode("overwrite").parquet(location)
    else:
        empty.write.mode("overwrite").insertInto(location, overwrite=True)
    after = read_location(spark, location).count()
    return before, after


def clear_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Empty each existing table and report ``table_name, rows_before, rows_after``."""
    rows = []
    for name, location in locations.items():
        counts = clear_table(spark, location)
        if counts is not None:
            rows.append((name, counts[0], counts[1]))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def read_reviews_query(spark: SparkSession, query: str, url: str | None = None,
                       **jdbc_options) -> DataFrame:
    """Run a user query as the review source, then rename and strictly clean.

    Without ``url`` the query runs on Spark's own catalog; with one it is sent
    to the database, which plans it (filters in the query run there).  Rows are
    renamed to ``Review``, ``Rating``, ``Restaurant``; only ratings that are
    numbers from 1 to 5 and usable text are kept.
    """
    if url:
        reader = spark.read.format("jdbc").option("url", url).option("query", query)
        for k, v in jdbc_options.items():
            reader = reader.option(k, v)
        raw = reader.load()
    else:
        raw = spark.sql(query)
    df = normalize_columns(raw)
    return clean_text(coerce_ratings(df, "Rating", "Rating"), "Review")

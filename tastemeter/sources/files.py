"""Whole folders put in place by renaming, on any file system that Spark can write to.

New rows are written aside first, by all executors.  Renaming them needs no data to be
moved, so a reader finds either the old folder or the complete new one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

#: What follows the name of a folder that a newer one has replaced; the time comes after it.
REPLACED = ".replaced-"


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    system, place = _at(spark, path)
    return system.exists(place)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a name that is free."""
    system, place = _at(spark, source)
    if not system.rename(place, _at(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def aside(path: str) -> str:
    """A new name beside ``path``, for rows that are still being written."""
    return f"{path.rstrip('/')}.next-{uuid.uuid4().hex}"


def put_in_place(spark: SparkSession, written: str, path: str) -> str | None:
    """Rename the folder ``written`` to ``path``; returns the new name of the folder that was there.

    The former folder is kept, so that the step can be undone; removing it is up to the caller.
    """
    path, former = path.rstrip("/"), None
    if exists(spark, path):
        former = f"{path}{REPLACED}{time.time_ns()}"
        rename(spark, path, former)
    try:
        rename(spark, written, path)
    except Exception:
        if former:
            rename(spark, former, path)
        raise
    return former


def named(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path meets a glob pattern, in the order of their names."""
    system, place = _at(spark, pattern)
    return sorted(str(f.getPath()) for f in system.globStatus(place) or ())


def current(spark: SparkSession, path: str) -> str:
    """``path``, or the folder it held before, if a replacement was cut off between its two renames."""
    if not exists(spark, path):
        former = named(spark, f"{path.rstrip('/')}{REPLACED}*")
        if former:
            return former[-1]
    return path


def move_files(spark: SparkSession, source: str, target: str, names: list[str]) -> None:
    """Move the named files of one folder into another, in that order; each appears whole or not at all."""
    system, folder = _at(spark, target)
    system.mkdirs(folder)
    for name in names:
        rename(spark, f"{source}/{name}", f"{target.rstrip('/')}/{name}")

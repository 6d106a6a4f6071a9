"""Replacing an output folder whole or not at all.

A new version is written beside the folder it replaces and takes its place by
renaming once it is complete.  A write that fails leaves the folder as it was.
The version before is kept beside it under a hidden name, because the library
deletes nothing that it did not make in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, then put that folder at ``path``.

    The new version is ``.<name>-new-<run>`` while it is written, the old one
    ``.<name>-old-<run>`` afterwards; readers of the parent folder skip both.
    """
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    target = files.makeQualified(target)
    run = uuid.uuid4().hex[:12]
    new, old = (Path(target.getParent(), f".{target.getName()}-{state}-{run}") for state in ("new", "old"))
    try:
        write(new.toString())
    except Exception:
        files.delete(new, True)
        raise
    replaced = files.exists(target)
    if replaced and not files.rename(target, old):
        raise OSError(f"cannot move {target} aside")
    if not files.rename(new, target):
        if replaced:
            files.rename(old, target)
        raise OSError(f"cannot move the new version to {target}")

"""Tables that are replaced as a whole, in one step.

Every version of a table gets a folder of its own.  When all of it is written,
an empty marker file is created whose name holds the version's number, the
state of the inputs it was made from, and its folder.  Creating the marker is
the switch: readers find the old version before and the new one after, never
parts of one.  A rerun on unchanged inputs finds their version and writes
nothing.  Folders of older versions stay, for jobs that still read them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsight.session import delete_own, drop_at_exit, file_system, new_work_path, shared_work_dir

#: Names the folder of lasting tables; without it they last as long as the application.
TABLES_SETTING = "spark.hubsight.tables.dir"
#: Rows of a sorted table that one task sorts and writes, few enough for its memory.
SORTED_ROWS = 250_000
#: Raised when a job's rules change, so that tables made by the old ones are not taken for current.
RULES = "2"


def tables_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder for the versions of a table that jobs on the same data folder share."""
    table = f"{name}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    lasting = spark.conf.get(TABLES_SETTING, None)
    if lasting:
        return f"{lasting.rstrip('/')}/{table}"
    own = f"{shared_work_dir(spark)}/tables-{spark.sparkContext.applicationId}"
    files, path = file_system(spark, own)
    if files.mkdirs(path):
        drop_at_exit(spark, own)
    return f"{own}/{table}"


def input_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes whenever a file below the paths is added, removed or rewritten.

    Only names, sizes and times are read, not the content.
    """
    state = 0
    for path in paths:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
                 .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
        count, mixed = files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor("file"), F.lit(0))).first()
        state = (state * 31 + mixed * 7 + count) % 2 ** 64
    return f"{RULES}-{state:016x}"


def _markers(spark: SparkSession, root: str) -> list[list[str]]:
    """``[number, state, folder]`` of all complete versions, oldest first."""
    files, path = file_system(spark, f"{root}/_versions")
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted(name.split(".") for name in names if name.count(".") == 2)


def current_version(spark: SparkSession, root: str, state: str | None = None) -> str | None:
    """Folder of the newest version, or of the newest made from inputs in this state; None if there is none."""
    folders = [folder for _, made_from, folder in _markers(spark, root) if state in (None, made_from)]
    return f"{root}/{folders[-1]}" if folders else None


def kept_version(spark: SparkSession, root: str, state: str, write: Callable[[str], None]) -> str:
    """Folder of the version made from inputs in this state.

    If it isn't the current one, ``write`` is called with a new folder, and
    that becomes the current version once ``write`` has returned.
    """
    root = root.rstrip("/")
    known = _markers(spark, root)
    if known and known[-1][1] == state:
        return f"{root}/{known[-1][2]}"
    folder = uuid.uuid4().hex
    write(f"{root}/{folder}")
    number = int(known[-1][0]) + 1 if known else 0
    files, marker = file_system(spark, f"{root}/_versions/{number:012d}.{state}.{folder}")
    files.mkdirs(marker.getParent())
    files.createNewFile(marker)
    return f"{root}/{folder}"


def write_sorted(df: DataFrame, path: str, order: list[Column], split_by: str | None = None) -> None:
    """Write a table whose files follow each other in the given order, one folder for each value of ``split_by``.

    The rows are written once before they are sorted: finding the borders of
    the ranges would otherwise compute them twice.  The number of ranges
    follows that of the rows, so that no task has to sort on disk.
    """
    spark, plain = df.sparkSession, new_work_path(df.sparkSession, "unsorted")
    df.write.parquet(plain)
    drop_at_exit(spark, plain)
    rows = spark.read.schema(df.schema).parquet(plain)
    rows = rows.repartitionByRange(rows.count() // SORTED_ROWS + 1, *order)
    if split_by:
        # A sort by the folder's column first is the one that the writer asks for; it leaves the order as it is.
        rows.sortWithinPartitions(F.asc(split_by), *order).write.partitionBy(split_by).parquet(path)
    else:
        rows.sortWithinPartitions(*order).write.parquet(path)
    delete_own(spark, plain)

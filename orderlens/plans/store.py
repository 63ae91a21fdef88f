"""Where jobs keep their output, and the committed-run layout of the
appendable order tables.

Jobs write Parquet datasets under an output root.  When none is given, the
root is a folder under the session's ``spark.sql.warehouse.dir`` named after
the job and the input folder, so a rerun over the same input finds its own
earlier output (and can resume) while different inputs never mix.

Appendable tables (used by the batch-append job and the streams) are the
source tables plus appended runs.  The source folder is never copied: the
root records its path, and each run of accepted batches writes only its own
rows, in a folder ``_run=<id>`` of each table.  The batch log, laid out the
same way, is written last and is the commit record.

A job can stop at any moment, so a folder may hold half of its files.  Spark
adds a success marker when a write is complete, and every reader here goes by
``finished_runs``, which lists marked folders only: a run that stopped
half-way is invisible and is simply redone.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.sources.tables import OrderTables, conform, read_tables

BASE_RUN = "base"
LOG_SCHEMA = "batch_id bigint, target string, n_rows int, accepted boolean, n_bad_rows int, _run string"


def default_root(spark: SparkSession, job: str, source: str) -> str:
    """``<warehouse>/orderlens/<job>/<digest of source and layout version>``."""
    from orderlens import __version__

    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    where = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(f"{where}|{__version__}".encode()).hexdigest()[:12]
    return f"{warehouse.rstrip('/')}/orderlens/{job}/{digest}"


def _file_system(spark: SparkSession, path: str):
    """The (possibly distributed) file system of ``path``, and the path as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, found = _file_system(spark, path)
    return fs.exists(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` came to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """Ids, in order, of the runs that wrote all of their part of ``folder``."""
    fs, found = _file_system(spark, folder)
    if not fs.exists(found):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(found)]
    runs = [name.removeprefix("_run=") for name in names if name.startswith("_run=")]
    return sorted(run for run in runs if is_complete(spark, f"{folder}/_run={run}"))


def read_runs(spark: SparkSession, folder: str, runs: list[str], schema: T.StructType | str) -> DataFrame:
    """What the given runs wrote to ``folder``; ``schema`` ends with ``_run``."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/_run={run}" for run in runs))


def write_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it again.

    Lineage ends here, and Spark knows how small the result is: it broadcasts
    a small run's rows to the tables' history rather than shuffling it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_dir(root: str, table: str) -> str:
    return f"{root}/tables/{schemas.TABLE_FILES[table]}"


def log_dir(root: str) -> str:
    return f"{root}/batch_log"


def tuples_dir(root: str) -> str:
    return f"{root}/batch_tuples"


def late_dir(root: str) -> str:
    return f"{root}/late_tuples"


def new_work_dir(root: str) -> str:
    """A folder of its own for a run's intermediate tables, which ``remove`` may delete."""
    return f"{root}/work/{uuid.uuid4().hex}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Only for folders that the calling run has made itself."""
    fs, found = _file_system(spark, path)
    fs.delete(found, True)


def derived_dir(root: str, name: str) -> str:
    return f"{root}/derived/{name}"


def seed_tables(spark: SparkSession, source: str, root: str) -> None:
    """Record ``source`` as the root's base tables, once; the tables are not copied."""
    if not is_complete(spark, f"{root}/_source"):
        row = spark.createDataFrame([(source,)], "source string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{root}/_source")


def source_of(spark: SparkSession, root: str) -> str:
    """The source folder recorded for ``root``."""
    return spark.read.parquet(f"{root}/_source").first()["source"]


def read_source(spark: SparkSession, root: str) -> OrderTables:
    """The source tables of ``root``, without what was appended to them."""
    return read_tables(spark, source_of(spark, root))


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Runs whose batch log is complete: their rows and results count."""
    return finished_runs(spark, log_dir(root))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """Committed batch outcomes (empty when nothing was applied yet)."""
    return read_runs(spark, log_dir(root), committed_runs(spark, root), LOG_SCHEMA)


def read_judged_tuples(spark: SparkSession, root: str) -> DataFrame:
    """batch_id, seq of every tuple that a committed run judged."""
    schema = "batch_id bigint, seq int, _run string"
    return read_runs(spark, tuples_dir(root), committed_runs(spark, root), schema).drop("_run")


def read_late_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Tuples that arrived after their batch was judged, as delivered, with the run that met
    them (``_run``).  They were not applied; deliver them again under a new batch_id."""
    schema = T.StructType([*schemas.INSERT_BATCHES.fields, T.StructField("_run", T.StringType())])
    return read_runs(spark, late_dir(root), committed_runs(spark, root), schema)


def read_store(spark: SparkSession, root: str) -> OrderTables:
    """The appendable tables: the source tables plus every committed run."""
    base = read_source(spark, root)
    runs = committed_runs(spark, root)
    frames = []
    for name, schema in schemas.TABLE_SCHEMAS.items():
        table = base.table(name)
        if runs:
            with_run = T.StructType([*schema.fields, T.StructField("_run", T.StringType())])
            table = table.unionByName(conform(read_runs(spark, table_dir(root, name), runs, with_run), schema))
        frames.append(table)
    return OrderTables(*frames)


def seed_derived(spark: SparkSession, root: str, name: str, df: DataFrame) -> None:
    """Write the starting version of a derived result once."""
    path = f"{derived_dir(root, name)}/_run={BASE_RUN}"
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)


def read_derived(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest committed version of a derived result, the only one read.

    A version is visible when it is the base version or its run is in the
    log.  Run ids sort in run order.
    """
    visible = set(committed_runs(spark, root)) & set(finished_runs(spark, derived_dir(root, name)))
    return spark.read.parquet(f"{derived_dir(root, name)}/_run={max(visible, default=BASE_RUN)}")


def remove_derived(spark: SparkSession, root: str, run_id: str) -> None:
    """Delete one run's version of every derived result.  Only for runs of the calling stream."""
    fs, found = _file_system(spark, f"{root}/derived")
    for entry in fs.listStatus(found):
        fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(entry.getPath(), f"_run={run_id}"), True)


def write_rows(spark: SparkSession, root: str, run_id: str, rows: dict[str, DataFrame]) -> OrderTables:
    """Write the rows that a run appends and return them as written.  They count once
    ``commit_run`` has written the run's log."""
    return OrderTables(
        *(write_back(rows[name], f"{table_dir(root, name)}/_run={run_id}") for name in schemas.TABLE_SCHEMAS)
    )


def commit_run(root: str, run_id: str, outcomes: DataFrame, derived: dict[str, DataFrame]) -> None:
    """Write a run's derived results, then its log, which makes the run count."""
    for name, df in derived.items():
        df.write.mode("overwrite").parquet(f"{derived_dir(root, name)}/_run={run_id}")
    outcomes.write.mode("overwrite").parquet(f"{log_dir(root)}/_run={run_id}")

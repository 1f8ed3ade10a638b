"""Table sink: versions of a layer table stored as Parquet.

Every write puts a new version's files under ``<root>/<layer>/<name>/data`` and,
once they are complete, one log row under ``versions``.  Readers take the newest
logged version, so runs that overlap don't touch each other's files and a run
stopped midway leaves the old table readable.  Old versions stay until the
owner of the warehouse removes them.

A table may be stored in parts, one folder per value of a column such as the
month.  A new version can then replace some parts and share the other folders
with the version before it.  Tables are in the catalog as ``<layer>.<name>``;
that name always shows the newest version that this program wrote.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_REGISTERING = threading.Lock()
_LOG = "layout string, written long, folders array<string>, run string"
_PART = "part"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def drop_name(spark: SparkSession, qualified: str, kind: str) -> None:
    """Remove ``qualified`` from the catalog if it is a table or view other than
    ``kind``.  Tables are external, so no file is touched."""
    if spark.catalog.tableExists(qualified):
        found = "VIEW" if spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
        if found != kind:
            spark.sql(f"DROP {found} {qualified}")


def _register(spark: SparkSession, layer: str, name: str, root: str, version: Row) -> None:
    """Point the catalog name at a version: a table over one folder, a view over several."""
    qualified = f"`{layer}`.`{name}`"
    path, schema = table_path(root, layer, name), _schema(version)
    with _REGISTERING:  # threads of one program share the catalog
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        if len(version["folders"]) > 1:
            drop_name(spark, qualified, "VIEW")
            columns = ", ".join(f"`{c}`" for c in schema.names)
            spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT {columns} "
                      f"FROM parquet.`{path}/{{{','.join(version['folders'])}}}`")
            return
        drop_name(spark, qualified, "TABLE")
        if (spark.catalog.tableExists(qualified)
                and spark.table(qualified).schema.simpleString() != schema.simpleString()):
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        location = f"{path}/{version['folders'][0]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {qualified}")


def _schema(version: Row) -> T.StructType:
    return T.StructType.fromJson(json.loads(version["layout"]))


def _read(spark: SparkSession, root: str, layer: str, name: str, version: Row,
          folders: Sequence[str] | None = None) -> DataFrame:
    folders = version["folders"] if folders is None else folders
    if not folders:
        return spark.createDataFrame([], _schema(version))
    return spark.read.schema(_schema(version)).parquet(*[f"{table_path(root, layer, name)}/{f}" for f in folders])


def _stage(df: DataFrame, root: str, layer: str, name: str, part: Column | None,
           kept: Sequence[str] = ()) -> Row:
    """Write the files of a version, to which the ``kept`` folders belong too."""
    spark, run = df.sparkSession, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    table = table_path(root, layer, name)
    path, folders = f"{table}/data/{run}", [f"data/{run}"]
    if part is None:
        df.write.parquet(path)
    else:
        # Rebalancing gives every part few files and splits large parts over tasks.
        df.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        parts = spark.read.schema(f"{_PART} string").parquet(path).distinct().collect()
        folders = sorted(f"data/{run}/{_PART}={r[0]}" for r in parts) + list(kept)
        if not folders:
            df.limit(0).write.parquet(f"{path}-empty")
            folders = [f"data/{run}-empty"]
    return Row(layout=df.schema.json(), folders=folders, run=run)


def _log(spark: SparkSession, root: str, layer: str, name: str, version: Row) -> Row:
    """Make a staged version the newest."""
    log = spark.createDataFrame([(version["layout"], time.time_ns(), version["folders"])], _LOG.rsplit(",", 1)[0])
    log.coalesce(1).write.parquet(f"{table_path(root, layer, name)}/versions/run={version['run']}")
    return version


def _written(df: DataFrame, root: str, layer: str, name: str, part: Column | None,
             kept: Sequence[str] = ()) -> Row:
    return _log(df.sparkSession, root, layer, name, _stage(df, root, layer, name, part, kept))


def refresh_together(tables: dict[str, DataFrame], root: str, layer: str) -> dict[str, DataFrame]:
    """As ``full_refresh`` for several tables: none changes before all their files are complete."""
    staged = {name: _stage(df, root, layer, name, None) for name, df in tables.items()}
    out = {}
    for name, version in staged.items():
        spark = tables[name].sparkSession
        _register(spark, layer, name, root, _log(spark, root, layer, name, version))
        out[name] = _read(spark, root, layer, name, version)
    return out


def write_version(df: DataFrame, root: str, layer: str, name: str) -> None:
    """Write ``df`` as the table's new version, without naming it in the catalog."""
    _written(df, root, layer, name, None)


def full_refresh(df: DataFrame, root: str, layer: str, name: str, part: Column | None = None) -> DataFrame:
    """Write ``df`` as the table's new version and register it; return that
    version, whatever other runs write meanwhile.  ``part`` is a text column of
    letters, digits, ``-`` and ``_`` with few values, never null, that deals the
    rows to parts."""
    version = _written(df, root, layer, name, part)
    _register(df.sparkSession, layer, name, root, version)
    return _read(df.sparkSession, root, layer, name, version)


def _newest(spark: SparkSession, root: str, layer: str, name: str) -> Row | None:
    try:
        newest = (spark.read.schema(_LOG).parquet(f"{table_path(root, layer, name)}/versions")
                  .orderBy(F.desc("run")).first())
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if newest is None:
        return None
    return Row(layout=newest["layout"], folders=newest["folders"] or [f"data/{newest['run']}"])


def has_table(spark: SparkSession, root: str, layer: str, name: str) -> bool:
    """Whether a complete version exists."""
    return _newest(spark, root, layer, name) is not None


def read_table(spark: SparkSession, root: str, layer: str, name: str,
               parts: Sequence[str] | None = None) -> DataFrame:
    """The newest complete version, or the named parts of it, with the schema it was written with."""
    newest = _newest(spark, root, layer, name)
    if newest is None:
        raise FileNotFoundError(f"no complete version of {layer}.{name} under {root}")
    chosen = None if parts is None else [f for f in newest["folders"] if _part_of(f) in set(parts)]
    return _read(spark, root, layer, name, newest, chosen)


def register_newest(spark: SparkSession, root: str, layer: str, name: str) -> None:
    """Let the catalog name show the newest complete version, as after a restart."""
    newest = _newest(spark, root, layer, name)
    if newest is None:
        raise FileNotFoundError(f"no complete version of {layer}.{name} under {root}")
    _register(spark, layer, name, root, newest)


def _part_of(folder: str) -> str:
    return folder.rpartition(f"{_PART}=")[2]


def replace_parts(df: DataFrame, root: str, layer: str, name: str, part: Column, parts: Sequence[str]) -> DataFrame:
    """New version in which ``df`` takes the place of ``parts``; all others keep their files.

    ``df`` may read the parts that it replaces.  One run at a time may replace
    parts of a table, as each builds on the version before it.
    """
    newest = _newest(df.sparkSession, root, layer, name)
    kept = [f for f in newest["folders"] if _part_of(f) not in set(parts)] if newest else []
    version = _written(df, root, layer, name, part, kept)
    _register(df.sparkSession, layer, name, root, version)
    return _read(df.sparkSession, root, layer, name, version)

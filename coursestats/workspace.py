"""Where jobs keep the tables they write.

A job run owns one fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``, which a cluster points at shared storage) and a
catalog database of the same name.  Jobs only ever add folders inside it:
a table is replaced by writing a new version folder and pointing the table
at it, so a failed write leaves the previous version readable and nothing is
ever deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session in one local process may leave it unset; a folder under the
    warehouse is then chosen.  On a cluster the machines would each write to
    their own disk, so a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(
                f"set spark.checkpoint.dir to a folder that all machines share (master: {master})")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Unlike a checkpoint the rows are compressed, later reads take only the
    columns they use, and their size is known to the optimiser.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/coursestats-staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later jobs read the stored rows instead of recomputing the plan, and a
    lost executor costs only the stored partitions it held.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


class Workspace:
    """A run's own folder and catalog database for the tables a job writes."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.name = name or f"coursestats_{stamp}_{uuid.uuid4().hex[:8]}"
        self.path = _join(root or checkpoint_root(spark), self.name)
        self.database = self.name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{_join(self.path, '_db')}'"
        )

    def table(self, name: str) -> str:
        """Qualified catalog name of table ``name`` in this workspace."""
        return f"`{self.database}`.`{name}`"

    def new_location(self, name: str) -> str:
        """A folder that no one has written yet, for a new version of table ``name``."""
        return _join(self.path, name, f"v_{uuid.uuid4().hex[:12]}")

    def lasting_location(self, name: str) -> str:
        """The one folder of table ``name``, the same in every run that names this workspace."""
        return _join(self.path, name, "rows")

    def sql(self, statement: str) -> DataFrame:
        """Run ``statement`` with this workspace's tables and views as the unqualified names."""
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

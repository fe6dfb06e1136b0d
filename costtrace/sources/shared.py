"""Tables that many runs share, each replacing the rows of its own districts.

A run writes its rows to a folder of its own and then adds one small file that says which districts it
covers.  Readers take every district from the latest run that covers it.  So

* a run that stops early changes nothing, and running it again completes it;
* a rerun replaces its districts whole, also years or districts that have no rows any more;
* runs over other districts can go on at the same time, and readers never see half a run.

Nothing is ever changed or deleted in place.  Folders of replaced runs stay for those who still read them.
"""

from __future__ import annotations

import json
import uuid
from contextlib import nullcontext
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costtrace.session import joins_in_place

#: One row a run and district: `filled` tells whether the run has rows of it, `columns` the table's schema then.
COVERS = "district_id BIGINT, version INT, run STRING, filled BOOLEAN, columns STRING"


class SharedTable:
    """A table under `path` with a `district_id`, partitioned by it and by `partition_by`."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = ("district_id",)):
        self.spark, self.path = spark, path.rstrip("/")
        self.partition_by = ["district_id", *[c for c in partition_by if c != "district_id"]]

    def _covers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COVERS).parquet(f"{self.path}/covers")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def replace(self, rows: DataFrame, districts: DataFrame | None = None, clustered: bool = False,
                order: Sequence[str] = (), finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Replace all rows of `districts` (district_id), by default of those that `rows` has.

        `rows` may read this table.  They are brought together by partition before they are written,
        unless they are `clustered`: lying together already, as those of a table with the same partitions do.
        Within a partition they lie in `order`, which keeps files small where neighbours are alike.
        `finish` gives the rows their last columns, each from its own row: wide columns that follow from a
        few others are then neither shuffled nor sorted.
        """
        run, covers = uuid.uuid4().hex, self._covers()
        version = 1 + (covers.agg(F.max("version")).first()[0] or 0) if covers is not None else 1
        folder = f"{self.path}/rows/run={run}"
        if not clustered:
            rows = rows.hint("rebalance", *self.partition_by)
        rows = finish(rows.sortWithinPartitions(*self.partition_by, *order))
        with joins_in_place(self.spark) if clustered else nullcontext():
            rows.write.option("compression", "zstd").partitionBy(*self.partition_by).parquet(folder)
        filled = {r[0] for r in self.spark.read.schema(rows.schema).parquet(folder).select("district_id").distinct().collect()}
        covered = filled if districts is None else filled | {r[0] for r in districts.select("district_id").distinct().collect()}
        done = [(i, version, run, i in filled, json.dumps(rows.schema.jsonValue())) for i in covered]
        self.spark.createDataFrame(done, COVERS).coalesce(1).write.mode("append").parquet(f"{self.path}/covers")

    def read(self, districts: DataFrame | None = None) -> DataFrame:
        """The current rows, of all districts or of some.  Columns that an older run lacks are null."""
        covers = self._covers()
        if covers is None:
            raise FileNotFoundError(f"no run has written the table {self.path}")
        latest = F.struct("version", "run", "filled", "columns")
        now = covers.groupBy("district_id").agg(F.max(latest).alias("now")).select("district_id", "now.*").collect()
        if not now:
            raise FileNotFoundError(f"no run has covered any district of the table {self.path}")
        schema = StructType.fromJson(json.loads(max(now, key=lambda r: (r.version, r.run)).columns))
        if districts is not None:
            wanted = {r[0] for r in districts.select("district_id").distinct().collect()}
            now = [r for r in now if r.district_id in wanted]
        folders = [f"{self.path}/rows/run={r.run}/district_id="
                   + ("__HIVE_DEFAULT_PARTITION__" if r.district_id is None else str(r.district_id)) for r in now if r.filled]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders)
                .select(*schema.names))

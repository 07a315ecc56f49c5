"""Tables kept by a stream: every micro-batch adds rows in folders of its own, and a small file names the live ones.

A micro-batch (epoch) writes its rows of a table to ``table/epoch-E`` and at the end the version file
``_versions/epoch-E``, which lists the folders that make up every table.  The next epoch reads just the
folders named there.  A retried epoch starts from the version before it and overwrites its own folders, so it
counts once; readers never see half an epoch.

Tables with a day column keep a folder per day, so an epoch reads only the days it touches.  Once ``fold_after``
folders of one day are alike in size class, they are folded into one of the next class.  Thus the folders read per
day stay few however long the stream runs, and each row is rewritten a few times only.

What a table holds is a view over its rows, which also serves to fold them:

* ``summed``  - counts added per key (insert new keys, add to known ones);
* ``latest``  - the row of the latest epoch per key (insert or overwrite);
* ``groups``  - all rows of the latest epoch that wrote a group (replace groups);
* ``least``   - the smallest value per key;
* ``kept``    - every row.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "epoch"
FOLD_AFTER = 8
# Day folders are reused after so many days, so odd dates in the data can't make more folders than this.
DAY_FOLDERS = 400
_DAY = "day_folder"
_WHOLE = "all"


@dataclass(frozen=True)
class StreamTable:
    """Stored columns (DDL), the view over them, and the date or timestamp column that picks the folder."""

    columns: str
    view: Callable[[DataFrame], DataFrame]
    day: str | None = None


def summed(*keys: str, value: str = "click_count") -> Callable[[DataFrame], DataFrame]:
    return lambda log: log.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def latest(*keys: str, value: str = "click_count") -> Callable[[DataFrame], DataFrame]:
    return lambda log: log.groupBy(*keys).agg(F.max_by(value, EPOCH).alias(value))


def groups(*group: str) -> Callable[[DataFrame], DataFrame]:
    def view(log: DataFrame) -> DataFrame:
        last = F.max(EPOCH).over(Window.partitionBy(*group))
        return log.withColumn("_last", last).where(F.col(EPOCH) == F.col("_last")).drop("_last", EPOCH)
    return view


def least(*keys: str, value: str) -> Callable[[DataFrame], DataFrame]:
    return lambda log: log.groupBy(*keys).agg(F.min(value).alias(value))


def kept(log: DataFrame) -> DataFrame:
    return log.drop(EPOCH)


def day_folder(day: Column) -> Column:
    """The folder of a date or timestamp; all that have no date share one."""
    return F.coalesce(F.pmod(F.unix_date(day.cast("date")), F.lit(DAY_FOLDERS)), F.lit(-1)).cast("string")


def day_folders(rows: DataFrame, day: str) -> list[str]:
    """The folders that the rows' days fall into, at most ``DAY_FOLDERS`` and one more."""
    return rows.agg(F.collect_set(day_folder(F.col(day)))).first()[0]


class StreamTables:
    """The tables under ``root``.  Use: ``begin`` an epoch, ``read`` earlier state, ``write``, then ``commit``."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StreamTable], fold_after: int = FOLD_AFTER):
        self.spark, self.root, self.tables, self.fold_after = spark, root.rstrip("/"), tables, fold_after
        self._load(None)

    # ---- versions -----------------------------------------------------------------
    def _children(self, path: str) -> list[str]:
        """Names of the folders in ``path``, none if it is missing."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []

    def _load(self, before: int | None) -> None:
        """Take the newest complete version, or the newest of an epoch before ``before``."""
        written = [int(name.removeprefix("epoch-")) for name in self._children(f"{self.root}/_versions")]
        known = [epoch for epoch in sorted(written, reverse=True) if before is None or epoch < before]
        # An epoch that stopped while it wrote its version has no mark of success.
        complete = (epoch for epoch in known if "_SUCCESS" in self._children(f"{self.root}/_versions/epoch-{epoch}"))
        self.epoch = next(complete, None)
        self.live: dict[str, dict[str, list]] = {}
        self.notes: dict = {}
        if self.epoch is not None:
            version = json.loads(self.spark.read.text(f"{self.root}/_versions/epoch-{self.epoch}").first()[0])
            self.live, self.notes = version["live"], version["notes"]

    def begin(self, epoch: int) -> None:
        """Start an epoch, or start it again, from the state that earlier epochs left."""
        if self.epoch != epoch - 1:
            self._load(epoch)
        self._writing = epoch
        self._live = {table: {day: list(folders) for day, folders in days.items()} for table, days in self.live.items()}

    def commit(self, **notes) -> None:
        """Make the epoch's rows part of the tables, with small facts to remember."""
        for table, days in self._live.items():
            for day, folders in days.items():
                self._fold(table, day, folders)
        self.notes = self.notes | notes
        self.live, self.epoch = self._live, self._writing
        text = json.dumps({"live": self.live, "notes": self.notes})
        self.spark.range(1).coalesce(1).select(F.lit(text)).write.mode("overwrite").text(f"{self.root}/_versions/epoch-{self.epoch}")

    # ---- rows ---------------------------------------------------------------------
    def _rows(self, table: str, paths: list[str]) -> DataFrame:
        schema = f"{self.tables[table].columns}, {EPOCH} bigint"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, table: str, days: list[str] | None = None) -> DataFrame:
        """The table as committed, or the part of it in some day folders."""
        live = self.live.get(table, {})
        paths = [f"{self.root}/{table}/{name}" for day in (live if days is None else days) for name, _ in live.get(day, [])]
        return self.tables[table].view(self._rows(table, paths))

    def log(self, table: str, days: list[str]) -> DataFrame:
        """The rows in some day folders as committed epochs wrote them, several for one key or not."""
        paths = [f"{self.root}/{table}/{name}" for day in days for name, _ in self.live.get(table, {}).get(day, [])]
        return self._rows(table, paths).drop(EPOCH)

    def written(self, table: str) -> DataFrame:
        """The rows that the current epoch has written to a table."""
        names = [name for folders in self._live.get(table, {}).values() for name, _ in folders]
        own = [name for name in names if name.partition("/")[0] == f"epoch-{self._writing}"]
        return self._rows(table, [f"{self.root}/{table}/{name}" for name in own]).drop(EPOCH)

    def _store(self, rows: DataFrame, table: str, name: str, epoch: int) -> list[tuple[str, str]]:
        """Write rows to a folder of the table and return the day folders in it with their paths."""
        day = self.tables[table].day
        rows = rows.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        if day is None:
            rows.hint("rebalance").write.mode("overwrite").parquet(f"{self.root}/{table}/{name}")
            return [(_WHOLE, name)]
        (rows.withColumn(_DAY, day_folder(F.col(day))).hint("rebalance", _DAY).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(_DAY).parquet(f"{self.root}/{table}/{name}"))
        found = [child for child in self._children(f"{self.root}/{table}/{name}") if child.startswith(_DAY)]
        return [(child.partition("=")[2], f"{name}/{child}") for child in found]

    def write(self, rows: DataFrame, table: str) -> None:
        """Add the epoch's rows to a table."""
        names = [field.split()[0] for field in self.tables[table].columns.split(",")]
        for day, name in self._store(rows.select(*names), table, f"epoch-{self._writing}", self._writing):
            self._live.setdefault(table, {}).setdefault(day, []).append([name, 0])

    def _fold(self, table: str, day: str, folders: list) -> None:
        while len(folders) >= self.fold_after and len({size for _, size in folders[-self.fold_after:]}) == 1:
            alike, size = folders[-self.fold_after:], folders[-1][1] + 1
            rows = self.tables[table].view(self._rows(table, [f"{self.root}/{table}/{name}" for name, _ in alike]))
            stored = self._store(rows, table, f"upto-{self._writing}-{day}-{size}", self._writing)
            folders[-self.fold_after:] = [[name, size] for _, name in stored]

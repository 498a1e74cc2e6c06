"""Tables kept in parts, each of which can be replaced without touching the others.

A change writes the new content of the parts it concerns to a folder of its
own, once. Then it writes a short list that names, for every part of the table,
the folder that holds it. Readers follow the latest complete list, so a change
shows at once or not at all, and after a stop the table reads as before.

One job at a time may change a table. Folders that no list in use names any
more stay until their owner removes them; ``superseded`` names them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schema import SERIES
from tickframe.session import list_names, path_exists

#: Rows for which a new table gets one bucket of series.
BUCKET_ROWS = 2_000_000


def series_bucket(buckets: int) -> Column:
    """The bucket, from 0 to ``buckets`` - 1, of a row's series."""
    return F.pmod(F.xxhash64(*SERIES), F.lit(buckets))


class PartTable:
    """The table under ``root``, with rows of ``schema`` and parts with short names."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def versions(self) -> list[str]:
        """Names of the complete lists, oldest first; each ends in the name of its change."""
        lists = sorted(list_names(self.spark, f"{self.root}/versions"))
        return [v for v in lists if path_exists(self.spark, f"{self.root}/versions/{v}/_SUCCESS")]

    def changes(self) -> list[str]:
        """Names of the changes made so far, oldest first."""
        return [v.split("-", 1)[1] for v in self.versions()]

    def parts(self, version: str | None = None) -> dict[str, str]:
        """The change that last wrote each part, as of ``version`` (the latest by default)."""
        version = version or next(reversed(self.versions()), None)
        if version is None:
            return {}
        return {r.part: r.change for r in self.spark.read.parquet(f"{self.root}/versions/{version}").collect()}

    def read(self, only: set[str] | None = None, version: str | None = None) -> DataFrame:
        """All rows, or those of the parts ``only``; other parts are not opened."""
        paths = [self._part(change, part) for part, change in self.parts(version).items() if only is None or part in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, change: str, parts: set[str] | None = None) -> None:
        """Put ``rows``, with a column ``part``, in place of ``parts`` (those of the rows by default).

        A part that gets no rows is gone. A change that was made already is not made again.
        Large parts are written by several tasks each, small ones together by one.
        """
        versions = self.versions()
        if change in self.changes():
            return
        folder = f"{self.root}/changes/{change}"
        rows.select(*self.schema.names, "part").hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
        written = {n.removeprefix("part=") for n in list_names(self.spark, folder) if n.startswith("part=")}
        listed = {p: c for p, c in self.parts().items() if p not in (parts or set())} | {p: change for p in written}
        number = int(versions[-1].split("-")[0]) + 1 if versions else 0
        self.spark.createDataFrame([*listed.items()], "part string, change string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.root}/versions/{number:08d}-{change}")

    def superseded(self, keep: int = 1) -> list[str]:
        """Folders of parts that none of the last ``keep`` versions reads."""
        used = {(c, p) for v in self.versions()[-keep:] for p, c in self.parts(v).items()}
        written = {(c, p) for v in self.versions() for p, c in self.parts(v).items()}
        return sorted(self._part(c, p) for c, p in written - used)

    def _part(self, change: str, part: str) -> str:
        return f"{self.root}/changes/{change}/part={part}"

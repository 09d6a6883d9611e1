"""Crash-safe versioned storage for incremental results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termflock.plans.layout import union_all
from termflock.sources.files import (
    find_files,
    read_metadata,
    create_overwrite_writer,
    write_note,
)

COMMIT_MARKER = "_COMMITTED"
# Tables that have this column are partitioned by it on write.
PART = "part"


class VersionStore:
    """A single-writer store of numbered versions, each holding a set of Parquet tables.

    A version becomes visible once its commit marker exists, and the marker is written last. Partial
    output from an interrupted job is ignored, then overwritten when that version is retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        markers = find_files(spark, f"{folder}/version=*/{COMMIT_MARKER}")
        self.numbers = sorted(
            int(path.split("/")[-2].removeprefix("version=")) for path in markers
        )
        self._notes: dict[int, dict] = {}

    @property
    def latest(self) -> int | None:
        """The latest committed version number, or None if the store is empty."""
        return self.numbers[-1] if self.numbers else None

    def path(self, number: int, name: str) -> str:
        """Return the path of table ``name`` in the given version."""
        return f"{self.folder}/version={number}/{name}"

    def commit(self, tables: dict[str, DataFrame], **facts) -> None:
        """Atomically commit ``tables`` as the next version, with ``facts`` as JSON metadata."""
        number = 0 if self.latest is None else self.latest + 1
        for name, df in tables.items():
            path = self.path(number, name)
            create_overwrite_writer(df, path, *({PART} & set(df.columns))).parquet(path)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        metadata = {"schemas": schemas, "facts": facts}
        write_note(self.spark, self.path(number, COMMIT_MARKER), metadata)
        self._notes[number] = metadata
        self.numbers.append(number)

    def facts(self, number: int | None = None) -> dict:
        """Return a version's commit metadata (default: latest), or ``{}`` for an empty store."""
        number = self.latest if number is None else number
        return {} if number is None else self._note(number)["facts"]

    def read(self, name: str, *numbers: int) -> DataFrame:
        """Read the union of table ``name`` across the given versions (default: latest)."""
        return self.read_numbered(name, *numbers).drop("version")

    def read_numbered(self, name: str, *numbers: int) -> DataFrame:
        """Like :meth:`read`, but include a ``version`` column."""
        if self.latest is None:
            raise FileNotFoundError(f"nothing has been saved in {self.folder}")
        numbers = numbers or (self.latest,)
        schema = StructType.fromJson(self._note(numbers[-1])["schemas"][name])
        paths = [self.path(number, name) for number in numbers]
        if PART in schema.names:
            # Partition discovery cannot span the table directory between version= and part=.
            dfs = (self.spark.read.schema(schema).parquet(path) for path in paths)
            return union_all(
                df.selectExpr("*", f"{n}L AS version") for df, n in zip(dfs, numbers)
            )
        reader = self.spark.read.schema(schema.add("version", "long"))
        return reader.option("basePath", self.folder).parquet(*paths)

    def _note(self, number: int) -> dict:
        if number not in self._notes:
            self._notes[number] = read_metadata(
                self.spark, self.path(number, COMMIT_MARKER)
            )
        return self._notes[number]

"""Read-only access to the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.rules import DEFAULT_RULES, Rules
from starmart.sources.paths import StoragePath, escape_glob
from starmart.sources.schemas import INPUT_SCHEMAS, TEXT_TABLES
from starmart.sources.tables import empty_dataframe
from starmart.sources.text_files import read_delimited

RULES_FILE = "rules.json"

# Limits the micro-batch size while a stream processes a backlog.
DEFAULT_FILES_PER_BATCH = 1000
# Overrides Spark's default of skipping files over a week older than the newest file seen.
_MAX_FILE_AGE = "36500d"


class Staging:
    """Input tables, accessed by name, and the business rules used to interpret them.

    Tables not passed as DataFrames are read from ``<input_dir>/<name>.parquet``; all-string tables
    use ``<name>.csv`` instead if it exists. If ``rules`` is omitted, it is loaded from
    ``<input_dir>/rules.json``, falling back to the defaults when that file is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None = None,
        rules: Rules | None = None,
        **tables: DataFrame,
    ) -> None:
        self.spark = spark
        self.folder = input_dir
        self.rules = rules or self._stored_rules()
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> Staging:
        """Return a copy with the given tables overridden."""
        return Staging(
            self.spark, self.folder, self.rules, **{**self._tables, **tables}
        )

    def without_rows(self, name: str) -> Staging:
        """Return a copy with the named table empty, as it is before its initial load."""
        return self.with_tables(
            **{name: empty_dataframe(self.spark, INPUT_SCHEMAS[name])}
        )

    def stream(
        self, name: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> DataFrame:
        """Read a table's incoming Parquet files as a streaming DataFrame."""
        # A literal streaming source path must be a directory; a glob also works for a single file.
        escaped_dir = escape_glob(self._folder_for(name))
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")

    def _read(self, name: str) -> DataFrame:
        stem = f"{self._folder_for(name)}/{name}"
        if name in TEXT_TABLES and StoragePath(self.spark, f"{stem}.csv").exists():
            return read_delimited(self.spark, f"{stem}.csv", TEXT_TABLES[name])
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{stem}.parquet")

    def _stored_rules(self) -> Rules:
        path = f"{self.folder}/{RULES_FILE}"
        if self.folder is None or not StoragePath(self.spark, path).exists():
            return DEFAULT_RULES
        return Rules.from_json(self.spark.read.text(path, wholetext=True).first()[0])

    def _folder_for(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(
                f"The table {name} was not given, and there is no folder to read."
            )
        return self.folder.rstrip("/")

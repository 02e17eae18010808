"""Read the input tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starassay.rules import DayRange
from starassay.settings import PARSE_TASKS
from starassay.sources.archive import flatten_events, read_event_archive
from starassay.sources.archive_lines import read_archive_files
from starassay.sources.schemas import INPUT_TABLES
from starassay.sources.stargazers import read_stargazers, read_user_profiles
from starassay.toolkit.files import infer_format
from starassay.toolkit.keyed import read_current_records


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<table>.parquet``, a file or directory, with the table's declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read one of ``schemas.INPUT_TABLES`` as stored."""
        path = self.path(name)
        if name == "archive_events":
            return read_event_archive(self.spark, path)
        if name == "archive_lines" and infer_format(path) == "json":
            return read_archive_files(self.spark, path)
        return read_current_records(self.spark, path, INPUT_TABLES[name])

    def documents(self, name: str) -> DataFrame:
        """Read a table of raw JSON, repartitioned for parsing if ``PARSE_TASKS`` is set."""
        df = self.table(name)
        num_partitions = PARSE_TASKS.of(self.spark)
        return df.repartition(num_partitions) if num_partitions else df

    def events(self, days: DayRange | None = None) -> DataFrame:
        """Read flattened events from the partitions in ``days``, or from all partitions."""
        return flatten_events(
            read_event_archive(self.spark, self.path("archive_events"), days)
        )

    def targets(self) -> DataFrame:
        """Read the target repositories as the single column ``target_repo``."""
        return self.table("targets").select("target_repo")

    def stargazers(self) -> DataFrame:
        """Read the star records of the target repositories."""
        return read_stargazers(self.spark, self.path("star_records"), self.targets())

    def profiles(self) -> DataFrame:
        """Read the flattened profile snapshot."""
        return read_user_profiles(self.spark, self.path("user_profiles"))

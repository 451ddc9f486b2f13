"""The published storm county-day table, brought up to date when revised event files arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators import storms as S
from stormgrid.session import materialize
from stormgrid.sources.sinks import CommitLog

KEYS = ("fips_code", "date")
CENT = 0.01


def oldest_event_files(events: DataFrame, years=config.YEARS) -> DataFrame:
    """Rows of each year's first revision."""
    files = S.select_event_files(events, years).select("source_file").distinct()
    oldest = files.groupBy(S.file_year().alias("year")).agg(F.min_by("source_file", F.struct(S.file_revision(), "source_file")).alias("source_file"))
    return events.where(F.col("source_file").isin([r.source_file for r in oldest.collect()]))  # one file name a year


def changed_county_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """County-days whose rows differ between two storm tables, with the events and damage of both.

    Both tables have at most one row per county and day; null equals null, and damage differs from a
    cent on. `change` is `added`, `removed` or `changed`.
    """
    values = [c for c in S.STORM_DAILY_COLUMNS if c not in KEYS]
    sides = [df.select(*KEYS, F.lit(i).alias("side"), F.struct(*values).alias("row")) for i, df in enumerate((before, after))]
    both = sides[0].unionByName(sides[1]).groupBy(*KEYS).agg(*(F.max(F.when(F.col("side") == i, F.col("row"))).alias(name) for i, name in enumerate(("old", "new"))))
    differs = F.coalesce(F.round(F.abs(F.col("old.total_damage") - F.col("new.total_damage")), 4) >= CENT, F.lit(False))
    for c in values:
        if c != "total_damage":
            differs |= ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    figures = [
        F.coalesce(F.col(f"{row}.{column}"), F.lit(0)).alias(f"{name}_{side}")
        for name, column in (("events", "total_events"), ("damage", "total_damage"))
        for side, row in (("before", "old"), ("after", "new"))
    ]
    return both.select(*KEYS, change.alias("change"), *figures).where("change is not null")


class StormTable:
    """Versions of the storm county-day table under one folder.

    A version is written whole to a folder of its own and committed after, so readers never see half of
    one, and a stopped refresh starts over. The table has at most one row per county and day, however
    many events there are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.commits = CommitLog(spark, f"{path}/_versions")

    def version(self) -> int | None:
        """Number of the newest version; None before the first."""
        return max(self.commits.numbers().values(), default=None)

    def read(self) -> DataFrame:
        """The newest version."""
        numbers = self.commits.numbers()
        return self.spark.read.parquet(f"{self.path}/{max(numbers, key=numbers.get)}")

    def publish(self, table: DataFrame) -> None:
        """Write and commit a new version."""
        version = self.version()
        version = 0 if version is None else version + 1
        folder = f"v{version:05d}-{uuid.uuid4().hex}"
        table.write.parquet(f"{self.path}/{folder}")
        self.commits.commit(folder, version)

    def refresh(self, events: DataFrame, crosswalk: DataFrame, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
        """Bring the table to the newest revision of every event and return the county-days that changed.

        An event that a newer file no longer has stays. If nothing changed, no version is written.
        """
        after = materialize(S.build_storm_daily(S.latest_event_revision(events, years), crosswalk, region, years), "storm_refresh")
        first = self.version() is None
        changes = materialize(changed_county_days(after.limit(0) if first else self.read(), after), "storm_changes")
        if first or not changes.isEmpty():
            self.publish(after)
        return changes

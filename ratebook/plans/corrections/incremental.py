"""Incrementally refresh the all-countries percentages table without a full recomputation."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratebook import storage
from ratebook.functions.causes import format_icd_code
from ratebook.functions.cells import parse_year_lenient
from ratebook.layout import DEATH_BAND_COLUMNS, RECORD_KEY
from ratebook.operators.joins import KeyBloomFilter, Lookup, null_safe_join
from ratebook.operators.pruning import build_range_filter
from ratebook.operators.reshape import union_by_name
from ratebook.plans.corrections.merge import apply_latest_updates, latest_updates
from ratebook.plans.pipeline.paired_sums import (
    ALL_COUNTRIES_SCHEMA,
    death_percentage_all_countries,
)
from ratebook.sinks import overwrite_parquet
from ratebook.sources.tables import SourceTables, TableFolder
from ratebook.workspace import new_temp_path, materialize

SECOND_LOAD_START = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)

# A refresh key identifies the unit of recomputation: the six warehouse rows that a deaths row contributes to.
# It uses the parsed year, because '2010' and '2010.0' map to the same warehouse rows.
_DENOMINATOR_KEY = ["country", "table_year", "sex"]
_REFRESH_KEY = [*_DENOMINATOR_KEY, "cause_code"]
_REFRESH_KEY_SCHEMA = "country string, table_year int, sex string, cause_code string"
_YEAR_MAPPING_SCHEMA = "year string, table_year int"


def _with_refresh_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"table_year": parse_year_lenient(), "cause_code": format_icd_code()}
    )


class AffectedRowFilter:
    """Filters the source tables to the rows that match the refresh keys of one or more loads.

    Range predicates on the countries, and on every raw year string that ``year_mapping`` lists for those years, are
    pushed down to each scan to skip partitions, files and row groups. A semi-join then selects the exact rows.
    """

    def __init__(self, key_lookups: Sequence[Lookup], year_mapping: DataFrame):
        self.units = union_by_name(lookup.rows for lookup in key_lookups)
        self.unit_count = sum(lookup.row_count for lookup in key_lookups)
        denominator_keys = materialize(
            self.units.select(*_DENOMINATOR_KEY).distinct(), "denominators"
        )
        self.denominators = Lookup(denominator_keys, _DENOMINATOR_KEY)
        years = null_safe_join(
            year_mapping,
            denominator_keys.select("table_year").distinct(),
            ["table_year"],
            "left_semi",
        )
        self.may_be_touched = build_range_filter(years, "year") & build_range_filter(
            denominator_keys, "country"
        )

    def population(self, df: DataFrame) -> DataFrame:
        return self._matching(df, self.denominators)

    def deaths(self, df: DataFrame, refresh_keys: Lookup) -> DataFrame:
        """Return the rows that match the ``refresh_keys`` of a single load."""
        return self._matching(
            df.withColumn("cause_code", format_icd_code()), refresh_keys
        ).drop("cause_code")

    def candidate_deaths(self, df: DataFrame) -> DataFrame:
        """Return the rows that match any load, plus a few false positives, in one pass with no shuffle at any size."""
        bloom_filter = KeyBloomFilter(self.units, _REFRESH_KEY, self.unit_count)
        candidates, _ = bloom_filter.split(
            _with_refresh_key(df.filter(self.may_be_touched))
        )
        return candidates.select(*RECORD_KEY, *DEATH_BAND_COLUMNS, "icd_code")

    def _matching(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        candidates = df.filter(self.may_be_touched).withColumn(
            "table_year", parse_year_lenient()
        )
        return lookup.join(candidates, "left_semi").drop("table_year")


class _PendingLoad(NamedTuple):
    """A load whose updates and refresh keys have been written, but whose percentages have not."""

    number: int
    arrived: DataFrame
    units: Lookup


@dataclass(frozen=True)
class IncrementalPercentages:
    """The all-countries warehouse table, stored as a snapshot plus the deltas of later loads.

    Load N writes ``corrections/load=N``, then its refresh keys to ``replaced/load=N``, and finally
    ``percentages/load=N``. Until that write commits, readers do not see the load and the next one overwrites it.
    Unaffected rows are not recomputed. They are rewritten only every ``snapshot_every`` loads, in a snapshot of all
    percentages and corrections. Earlier loads are then never read again and can be expired.
    """

    spark: SparkSession
    sources: SourceTables
    folder: str
    snapshot_every: int = 12

    def initialise(self) -> None:
        """Write the initial snapshot from the uncorrected deaths, unless the table already exists."""
        if not self._current_loads():
            # A year can only reach the warehouse if its raw string matches one in the population table.
            year_mapping = (
                self.sources.population.select("year")
                .distinct()
                .withColumn("table_year", parse_year_lenient())
            )
            self._save("spellings", 0, year_mapping)
            self._save("percentages", 0, death_percentage_all_countries(self.sources))

    def apply(self, updates: DataFrame, *later_updates: DataFrame) -> None:
        """Recompute only the combinations of country, year, sex and cause that ``updates`` affect.

        The latest update per key is chosen from both earlier and new corrections, including deletes, so stale or
        replayed loads are safe. Each of ``later_updates`` is applied as a separate load. The table is refreshed
        after each load, but all loads share one scan of the sources.
        """
        self.initialise()
        numbered_batches = enumerate(
            [updates, *later_updates], max(self._current_loads()) + 1
        )
        loads = [self._receive(load_id, batch) for load_id, batch in numbered_batches]
        row_filter = AffectedRowFilter(
            [load.units for load in loads],
            self._open("spellings", [0], _YEAR_MAPPING_SCHEMA),
        )
        sources = self.sources._replace(
            population=row_filter.population(self.sources.population)
        )
        if later_updates:
            sources = sources._replace(
                deaths=materialize(
                    row_filter.candidate_deaths(sources.deaths), "candidate-deaths"
                ),
                population=materialize(sources.population, "touched-population"),
            )
        for load in loads:
            self._refresh(load, row_filter, sources)

    def read(self) -> DataFrame:
        """Return the current table, taking each refresh key's rows from the latest load that replaced it."""
        snapshot_id, *delta_ids = self._current_loads()
        df = self._open("percentages", [snapshot_id], ALL_COUNTRIES_SCHEMA)
        if delta_ids:
            replaced_keys = self._open(
                "replaced", delta_ids, _REFRESH_KEY_SCHEMA
            ).withColumnRenamed("table_year", "year")
            key_columns = replaced_keys.drop("load").columns
            latest_loads = Lookup(
                materialize(
                    replaced_keys.groupBy(*key_columns).agg(
                        F.max("load").alias("load")
                    ),
                    "newest-loads",
                ),
                key_columns,
            )
            deltas = self._open("percentages", delta_ids, ALL_COUNTRIES_SCHEMA)
            unchanged = latest_loads.join(df, "left_anti", stage_candidates=True)
            df = unchanged.unionByName(
                latest_loads.join(deltas, "left_semi", [*key_columns, "load"])
            )
        return df.select(*ALL_COUNTRIES_SCHEMA.names)

    def _receive(self, load_id: int, updates: DataFrame) -> _PendingLoad:
        new_updates = self._save(
            "arrived" if self._is_snapshot(load_id) else "corrections",
            load_id,
            latest_updates(updates),
        )
        refresh_keys = self._save(
            "replaced",
            load_id,
            _with_refresh_key(new_updates).select(*_REFRESH_KEY).distinct(),
        )
        return _PendingLoad(load_id, new_updates, Lookup(refresh_keys, _REFRESH_KEY))

    def _refresh(
        self, load: _PendingLoad, row_filter: AffectedRowFilter, sources: SourceTables
    ) -> None:
        load_id, new_updates, refresh_keys = load
        previous_ids = [
            committed_id for committed_id in self._current_loads() if committed_id > 0
        ]
        corrections = new_updates
        if previous_ids:
            corrections = new_updates.unionByName(
                self._open("corrections", previous_ids, new_updates.schema).drop("load")
            )
        if self._is_snapshot(load_id):
            corrections = self._save(
                "corrections", load_id, latest_updates(corrections)
            )

        latest = (
            materialize(
                latest_updates(row_filter.deaths(corrections, refresh_keys)),
                "latest-updates",
            )
            if previous_ids
            else new_updates
        )
        deaths = row_filter.deaths(sources.deaths, refresh_keys)
        if not refresh_keys.is_small:
            # A large merge reads its input several times, so materialize it to avoid rescanning all sources.
            deaths = materialize(deaths, "touched-deaths")
        percentages = self._recompute(sources._replace(deaths=deaths), latest)
        if self._is_snapshot(load_id):
            unchanged = refresh_keys.join(
                self.read().withColumn("table_year", col("year")), "left_anti"
            )
            percentages = percentages.unionByName(unchanged.drop("table_year"))
        self._save("percentages", load_id, percentages)

    @staticmethod
    def _recompute(sources: SourceTables, latest: DataFrame) -> DataFrame:
        merged = apply_latest_updates(sources.deaths.filter("icd_code = 10"), latest)
        deaths = merged.unionByName(
            sources.deaths.filter("icd_code <> 10"), allowMissingColumns=True
        )
        return death_percentage_all_countries(sources._replace(deaths=deaths))

    def _is_snapshot(self, load_id: int) -> bool:
        return load_id % self.snapshot_every == 0

    def _current_loads(self) -> list[int]:
        """Return the IDs of the latest committed snapshot and the committed loads after it."""
        committed_ids = storage.list_committed_partitions(
            self.spark, f"{self.folder}/percentages", "load"
        )
        snapshot_id = max(
            (load_id for load_id in committed_ids if self._is_snapshot(load_id)),
            default=0,
        )
        return [load_id for load_id in committed_ids if load_id >= snapshot_id]

    def _save(self, part: str, load_id: int, df: DataFrame) -> DataFrame:
        return overwrite_parquet(df, f"{self.folder}/{part}/load={load_id}")

    def _open(
        self, part: str, load_ids: Sequence[int], schema: StructType | str
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{part}"
        )
        return reader.parquet(
            *(f"{self.folder}/{part}/load={load_id}" for load_id in load_ids)
        )


def run_incremental_percentage_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the all-countries percentages, then apply corrections in two loads: received before 2024, and since."""
    tables = TableFolder(spark, data_dir)
    percentages = IncrementalPercentages(
        spark, tables.sources(), output_dir or new_temp_path(spark, "incremental")
    )
    percentages.initialise()
    updates = tables.read("death_updates")
    percentages.apply(
        updates.filter(col("received_at") < SECOND_LOAD_START),
        updates.filter(col("received_at") >= SECOND_LOAD_START),
    )
    return percentages.read()

"""Death percentages across all countries, updated incrementally from a stream of wide-format death rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratebook.layout import DEATH_BAND_COLUMNS, POPULATION_JOIN_KEY
from ratebook.plans.pipeline.paired_sums import (
    DEATH_SUMS,
    POPULATION_SUMS,
    denominators,
    compute_paired_sums,
    to_percentage_rows,
    aggregate_paired_sums,
)
from ratebook.sources.tables import TableFolder
from ratebook.streaming.keyed_table import KeyedTable, start_foreach_batch
from ratebook.workspace import new_temp_path, materialize

_KEYS = ["year", "sex", "cause_code"]
_SUMS_SCHEMA = ", ".join(
    [f"{key} string" for key in _KEYS]
    + [f"{s} double" for s in DEATH_SUMS + POPULATION_SUMS]
)


class PooledPercentages:
    """Maintains the death and population sums for each percentage, since percentages are not additive.

    Each micro-batch is aggregated before it is joined to the population. A stream-static join would run before
    the aggregation and cause skew, sending all rows for a large country and year to one task.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = output_dir
        self.sums = KeyedTable(spark, f"{output_dir}/sums", _KEYS, _SUMS_SCHEMA)

    def start(
        self,
        deaths_df: DataFrame,
        population_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the wide ``deaths_df`` stream. The static ``population_df`` is aggregated once at startup."""
        population_sums_df = materialize(denominators(population_df), "denominators")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.sums.add(
                aggregate_paired_sums(
                    compute_paired_sums(batch_df, population_sums_df), _KEYS
                ),
                batch_id,
                lambda df: aggregate_paired_sums(df, _KEYS),
            )

        return start_foreach_batch(
            deaths_df.selectExpr(*POPULATION_JOIN_KEY, "cause", *DEATH_BAND_COLUMNS),
            self.folder,
            process_batch,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the percentage by year (as a string), sex, age category and cause."""
        return to_percentage_rows(self.sums.read())


def run_stream_death_percentage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the death rows that arrived since the last run and return the percentages pooled across countries."""
    tables = TableFolder(spark, data_dir)
    job = PooledPercentages(
        spark, output_dir or new_temp_path(spark, "pooled-percentages")
    )
    job.start(
        tables.stream("deaths_icd10"), tables.read("population")
    ).awaitTermination()
    return job.read()

"""Final death rates by age and cause, with all adjustments applied in sequence."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratebook.functions.ages import (
    ABRIDGED_GROUPS,
    AGE_CATEGORIES,
    KNOWN_AGE_BANDS,
    get_band_columns,
    sum_bands_by_group,
)
from ratebook.functions.causes import is_ill_defined, is_single_cause
from ratebook.functions.wide import add_up, alias_columns
from ratebook.layout import DEATH_BAND_COLUMNS, POPULATION_JOIN_KEY
from ratebook.operators.joins import balanced_join
from ratebook.operators.reshape import to_long
from ratebook.plans.adjustments.overlaps import keep_best_reports
from ratebook.plans.adjustments.population_gaps import estimate_cells
from ratebook.plans.corrections.merge import merge_updates
from ratebook.plans.counts import (
    CAUSE_KEY,
    GROUP_DEATHS,
    GROUP_POPULATION,
    GROUPS,
    RATE_BASE,
    national_deaths,
    get_national_population,
)
from ratebook.sinks import overwrite_parquet
from ratebook.sources.tables import TableFolder, tag_revision
from ratebook.workspace import (
    default_settings,
    new_temp_path,
    repartition_small_scan,
    materialize,
)

logger = logging.getLogger(__name__)

# Indices of the abridged age groups in each age category.
_GROUPS_BY_CATEGORY = {
    category: [
        group
        for group, group_bands in enumerate(ABRIDGED_GROUPS.values())
        if group_bands[0] in category_bands
    ]
    for category, category_bands in AGE_CATEGORIES.items()
}
_CATEGORY_POPULATION_COLUMNS = [
    f"residents_{index}" for index in range(len(_GROUPS_BY_CATEGORY))
]
# The JVM does not JIT-compile methods above this size, so skip whole-stage codegen when wide rows would exceed it.
_JIT_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _aggregate_causes_by_age_group(reports: DataFrame) -> DataFrame:
    """Aggregate national deaths by cause and age group, with an ``age_factor`` that allocates deaths of unknown age.

    If a cause has no deaths of known age, its unknown-age deaths are counted in ``unplaced`` instead.
    """
    band_deaths = national_deaths(
        reports.filter(is_single_cause()), DEATH_BAND_COLUMNS[1:]
    )
    group_deaths = band_deaths.select(
        *CAUSE_KEY,
        *sum_bands_by_group("deaths", ABRIDGED_GROUPS),
        col("deaths26").alias("unknown"),
    )
    unknown_age_cols = alias_columns(
        {
            "age_factor": "1 + unknown / GREATEST(known, 1)",
            "unplaced": "IF(known = 0, unknown, 0)",
        }
    )
    causes = group_deaths.fillna(0).withColumn("known", add_up(GROUP_DEATHS))
    return causes.select(
        *CAUSE_KEY, *GROUP_DEATHS, *unknown_age_cols, is_ill_defined().alias("is_vague")
    )


def _age_adjusted_deaths_sql(group: int) -> str:
    """Return SQL for a cause's deaths in one age group, including the group's share of unknown-age deaths."""
    return f"deaths_{group} * age_factor"


def _compute_redistribution_factors(causes: DataFrame) -> DataFrame:
    """Compute each age group's scaling factor for defined causes, and unallocated deaths, per country, year and sex."""
    ill_defined_sums = {
        f"vague_{group}": f"SUM(IF(is_vague, {_age_adjusted_deaths_sql(group)}, 0))"
        for group in GROUPS
    }
    defined_sums = {
        f"defined_{group}": f"SUM(IF(is_vague, 0, {_age_adjusted_deaths_sql(group)}))"
        for group in GROUPS
    }
    totals = causes.groupBy(POPULATION_JOIN_KEY).agg(
        *alias_columns(
            ill_defined_sums | defined_sums | {"unknown_age": "SUM(unplaced)"}
        )
    )
    factor_exprs = {
        f"growth_{group}": f"1 + COALESCE(TRY_DIVIDE(vague_{group}, defined_{group}), 0)"
        for group in GROUPS
    }
    unallocated = add_up(
        f"IF(defined_{group} = 0, vague_{group}, 0)" for group in GROUPS
    )
    return totals.select(
        *POPULATION_JOIN_KEY,
        *alias_columns(factor_exprs),
        "unknown_age",
        unallocated.alias("ill_defined"),
    )


def _estimate_category_populations(
    required_keys: DataFrame, population: DataFrame
) -> DataFrame:
    """Return the gap-filled population for each required key, with one column per age category.

    A category is null if any of its age groups has no estimate.
    """
    band_population = get_national_population(
        population, get_band_columns("pop", KNOWN_AGE_BANDS)
    )
    group_population = band_population.select(
        *POPULATION_JOIN_KEY, *sum_bands_by_group("pop", ABRIDGED_GROUPS)
    )

    def sum_if_complete(groups: list[int]) -> str:
        estimate = f"IF(band IN ({', '.join(map(str, groups))}), estimate, NULL)"
        return f"IF(COUNT({estimate}) = {len(groups)}, SUM({estimate}), NULL)"

    cells = estimate_cells(
        required_keys, group_population, dict(zip(GROUPS, GROUP_POPULATION))
    )
    return cells.groupBy(*POPULATION_JOIN_KEY).agg(
        *alias_columns(
            dict(
                zip(
                    _CATEGORY_POPULATION_COLUMNS,
                    map(sum_if_complete, _GROUPS_BY_CATEGORY.values()),
                )
            )
        )
    )


def final_cause_estimates(
    deaths: DataFrame, updates: DataFrame, population: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``estimates`` under ``output_dir`` with national rates by year, sex, age category and defined cause.

    Corrections are merged into the ICD-10 ``deaths``, and one report is kept per location and year. Each cause's
    unknown-age deaths are redistributed proportionally across its age groups, then each group's ill-defined deaths
    across its defined causes. Deaths that cannot be redistributed are written to ``unspread``. Missing population
    values are imputed from the nearest years.
    """
    merged = tag_revision(merge_updates(deaths, updates).drop("update_id"), 10)
    causes = materialize(
        _aggregate_causes_by_age_group(keep_best_reports(merged)), "causes"
    )
    totals = materialize(_compute_redistribution_factors(causes), "report-totals")

    unallocated = totals.filter("unknown_age > 0 OR ill_defined > 0").select(
        *POPULATION_JOIN_KEY, "unknown_age", "ill_defined"
    )
    if report_count := overwrite_parquet(unallocated, f"{output_dir}/unspread").count():
        logger.warning(
            "%d reports have deaths that could not be spread; see %s/unspread",
            report_count,
            output_dir,
        )

    def sum_by_category(group_expr) -> list[str]:
        return [
            " + ".join(map(group_expr, groups))
            for groups in _GROUPS_BY_CATEGORY.values()
        ]

    measures = {
        "reported_deaths": sum_by_category(lambda group: f"deaths_{group}"),
        "adjusted_deaths": sum_by_category(
            lambda group: f"{_age_adjusted_deaths_sql(group)} * growth_{group}"
        ),
        "population": _CATEGORY_POPULATION_COLUMNS,
    }
    # Combine scaling factors and population into one row per report, so causes are joined once, before unpivoting.
    category_population = _estimate_category_populations(
        totals.select(POPULATION_JOIN_KEY), population
    )
    factors = materialize(
        totals.drop("unknown_age", "ill_defined").join(
            category_population, POPULATION_JOIN_KEY, "left"
        ),
        "report-factors",
    )
    defined_causes = balanced_join(
        causes.filter("NOT is_vague").drop("is_vague", "unplaced"),
        factors,
        POPULATION_JOIN_KEY,
    )
    cells = to_long(
        defined_causes, CAUSE_KEY, "age_group_category", _GROUPS_BY_CATEGORY, measures
    ).filter("reported_deaths > 0")
    rate_expr = f"TRY_DIVIDE({RATE_BASE} * adjusted_deaths, population) AS rate"
    estimates = cells.selectExpr(
        *POPULATION_JOIN_KEY, "age_group_category", "cause", *measures, rate_expr
    )
    with default_settings(estimates.sparkSession, _JIT_CODEGEN_SETTINGS):
        return overwrite_parquet(estimates, f"{output_dir}/estimates")


def run_final_cause_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections, deduplicate reports, redistribute unknown ages and ill-defined causes, and compute rates."""
    tables = TableFolder(spark, data_dir)
    inputs = (
        repartition_small_scan(tables.read("deaths_icd10")),
        tables.read("death_updates"),
        tables.read("population"),
    )
    return final_cause_estimates(
        *inputs, output_dir or new_temp_path(spark, "estimates")
    )

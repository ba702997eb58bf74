"""Aggregate deaths along the cause classification.

Graph algorithms run on the code lists only. Deaths are pre-aggregated by code and joined to the result once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, try_divide

from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import parse_count, filter_valid_years
from ratebook.operators.graphs import connected_components, find_paths_to_root
from ratebook.operators.joins import Lookup
from ratebook.plans.counts import CAUSE_KEY, max_counts_by_key
from ratebook.sources.tables import TableFolder
from ratebook.workspace import checkpoint, materialize

_CODE_KEY = ["icd_code", "code"]
_NODE = "STRUCT(icd_code, code)"


def _sum_deaths_by_code(deaths: DataFrame, code_expr: str) -> DataFrame:
    return (
        filter_valid_years(deaths.filter("country IS NOT NULL AND cause IS NOT NULL"))
        .groupBy("country", "year", "icd_code", expr(f"{code_expr} AS code"))
        .agg(F.sum(parse_count("deaths1")).alias("deaths"))
        .filter("deaths IS NOT NULL")
    )


def cause_tree_rollup(deaths: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ``deaths`` (including descendants) and ``own_deaths`` per country, year and listed code.

    ``depth`` is the code's number of ancestors. The hierarchy may have any depth, missing parents or cycles.
    """
    paths = find_paths_to_root(
        codes.selectExpr(
            f"{_NODE} AS node", "STRUCT(icd_code, parent_code AS code) AS parent"
        )
    )
    depths = paths.selectExpr("node AS upper", "SIZE(path) - 1 AS depth")
    ancestors = (
        paths.selectExpr("node", "EXPLODE(path) AS upper")
        .join(depths, "upper")
        .selectExpr("node.*", "upper.code AS upper_code", "depth")
    )
    return (
        Lookup(checkpoint(ancestors), _CODE_KEY)
        .join(_sum_deaths_by_code(deaths, "cause"))
        .groupBy("country", "year", "icd_code", "upper_code", "depth")
        .agg(
            F.sum("deaths").alias("deaths"),
            expr("SUM(IF(code = upper_code, deaths, 0)) AS own_deaths"),
        )
        .withColumnRenamed("upper_code", "code")
    )


def run_cause_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll deaths up the cause hierarchy, from detailed codes through blocks to chapters."""
    tables = TableFolder(spark, data_dir)
    return cause_tree_rollup(tables.all_deaths(), tables.read("cause_codes"))


def build_comparable_groups(codes: DataFrame) -> DataFrame:
    """Map each code to its connected component of split or merged codes, identified by the smallest member."""
    nodes = codes.selectExpr(f"{_NODE} AS node")
    edges = (
        codes.selectExpr(f"{_NODE} AS one", "EXPLODE(next_codes) AS successor")
        .selectExpr(
            "one", "STRUCT(one.icd_code + 1 AS icd_code, successor AS code) AS other"
        )
        .join(nodes.withColumnRenamed("node", "other"), "other", "left_semi")
    )
    components = connected_components(nodes, edges)
    component_sizes = components.groupBy("component").agg(
        expr("INT(COUNT(*)) AS group_size")
    )
    return components.join(component_sizes, "component").selectExpr(
        "node.*",
        "component.icd_code AS group_icd_code",
        "component.code AS group_code",
        "group_size",
    )


def cause_concordance_series(deaths: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum deaths by comparable cause group, country, year and ICD revision.

    ICD-10 maps to ICD-9 at the three-character level, so its detailed codes are truncated to that length.
    """
    return (
        Lookup(checkpoint(build_comparable_groups(codes)), _CODE_KEY)
        .join(_sum_deaths_by_code(deaths, "IF(icd_code = 10, LEFT(cause, 3), cause)"))
        .groupBy(
            "group_icd_code", "group_code", "group_size", "country", "year", "icd_code"
        )
        .agg(F.sum("deaths").alias("deaths"))
    )


def run_cause_concordance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track causes across the four ICD revisions by grouping codes that split or merge."""
    tables = TableFolder(spark, data_dir)
    return cause_concordance_series(tables.all_deaths(), tables.read("cause_codes"))


def _deduplicate_national_deaths(deaths: DataFrame) -> DataFrame:
    """Keep the national list with the most causes per country, year and revision, taking the maximum count per key."""
    national = deaths.filter(
        "admin1 IS NULL AND subdiv IS NULL AND sex IN ('1', '2', '9')"
    ).filter(is_single_cause())
    causes = materialize(
        max_counts_by_key(national, ["icd_code", "list", *CAUSE_KEY], ["deaths1"]),
        "national-causes",
    )
    list_sizes = causes.groupBy("country", "year", "icd_code", "list").agg(
        count_distinct("cause").alias("causes")
    )
    best_lists = list_sizes.groupBy("country", "year", "icd_code").agg(
        expr("MAX(STRUCT(causes, list)).list AS list")
    )
    return Lookup(checkpoint(best_lists), best_lists.columns).join(causes, "left_semi")


def revision_comparability(deaths: DataFrame, codes: DataFrame) -> DataFrame:
    """Measure the change in national deaths per comparable cause group when countries switched ICD revision.

    Each country's first year in revision ``icd_code`` is compared with the preceding year in the previous revision,
    and countries are pooled. A ``comparability_ratio`` far from 1 indicates a change in coding, not in mortality;
    multiplying earlier figures by it makes them comparable with later ones. Regional rows, secondary lists and
    duplicates are excluded, because a change in how often deaths are reported would look like a coding change.
    """
    series = materialize(
        cause_concordance_series(_deduplicate_national_deaths(deaths), codes),
        "concordance-series",
    )
    group_key = ["group_icd_code", "group_code"]
    first_year = F.min("year").over(Window.partitionBy("country", "icd_code"))
    after = series.withColumn("first_year", first_year).filter("year = first_year")
    before = series.selectExpr(
        *group_key,
        "country",
        "year + 1 AS year",
        "icd_code + 1 AS icd_code",
        "deaths AS earlier",
    )
    return (
        after.join(before, [*group_key, "country", "year", "icd_code"])
        .groupBy(*group_key, "icd_code")
        .agg(
            count("*").alias("countries"),
            F.sum("earlier").alias("deaths_before"),
            F.sum("deaths").alias("deaths_after"),
        )
        .withColumn("comparability_ratio", try_divide("deaths_after", "deaths_before"))
    )


def run_revision_comparability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the discontinuity that each ICD revision introduced in the time series of comparable causes."""
    tables = TableFolder(spark, data_dir)
    return revision_comparability(tables.all_deaths(), tables.read("cause_codes"))

"""Compare countries by cause profile: the distribution of deaths by the first letter of the cause code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratebook.functions.cells import parse_count, filter_valid_years
from ratebook.operators.clustering import k_means
from ratebook.operators.neighbours import nearest_neighbours
from ratebook.plans.counts import sum_deaths_by_letter
from ratebook.sources.tables import TableFolder
from ratebook.workspace import checkpoint


def _with_total_deaths(deaths: DataFrame) -> DataFrame:
    return deaths.filter("country IS NOT NULL").withColumn(
        "deaths", parse_count("deaths1")
    )


def similar_countries(
    deaths: DataFrame, num_neighbours: int = 5, search_radius: float = 0.5
) -> DataFrame:
    """Find each country's nearest neighbours by cosine similarity of their cause profiles over all years.

    The default ``search_radius`` may rarely miss a true neighbour and return the next best; 1 makes the search exact.
    """
    profiles = sum_deaths_by_letter(_with_total_deaths(deaths), ["country"]).filter(
        "deaths > 0"
    )
    neighbours = nearest_neighbours(
        profiles.selectExpr("country AS id", "by_letter AS vector"),
        num_neighbours,
        search_radius,
    )
    return neighbours.withColumnRenamed("id", "country")


def run_similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours by cause profile."""
    return similar_countries(TableFolder(spark, data_dir).read("deaths_icd10"))


def cause_profile_clusters(
    deaths: DataFrame, num_clusters: int = 5, min_deaths: int = 100
) -> DataFrame:
    """Cluster country-years by their share of deaths per cause letter, and return each one's distance to its centroid.

    Country-years with fewer than ``min_deaths`` are excluded, as their shares are mostly noise.
    """
    profiles = (
        sum_deaths_by_letter(
            filter_valid_years(_with_total_deaths(deaths)), ["country", "year"]
        )
        .filter(col("deaths") >= min_deaths)
        .selectExpr(
            "country",
            "year",
            "deaths",
            "TRANSFORM(by_letter, part -> part / deaths) AS shares",
        )
    )
    return k_means(checkpoint(profiles), "shares", num_clusters).drop("shares")


def run_cause_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country-years into five clusters by cause profile."""
    return cause_profile_clusters(TableFolder(spark, data_dir).read("deaths_icd10"))

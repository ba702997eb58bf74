"""Age band definitions and groupings.

Band 1 is all ages, 2-6 are the ages 0 to 4, 7-24 span five years each from 5-9 to 90-94,
25 is 95 and over, and 26 is unknown age.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from ratebook.functions.wide import alias_columns, sum_non_null_sql

AgeGrouping = Mapping[str | int, Sequence[int]]

OLDEST_CATEGORY = "old-80+"

# Age categories of the warehouse table. The oldest is a catch-all for every band not assigned elsewhere,
# including the all-ages total, infants and unknown age.
WAREHOUSE_CATEGORIES = {
    "kid-before-10": range(3, 8),
    "teenager-10-19": range(8, 10),
    "young-adult-20-29": range(10, 12),
    "adult-30-54": range(12, 17),
    "elder-55-79": range(17, 22),
    OLDEST_CATEGORY: (1, 2, *range(22, 27)),
}

# The same categories, with bands that exactly match the age range in each label.
AGE_CATEGORIES = {
    **WAREHOUSE_CATEGORIES,
    "kid-before-10": range(2, 8),
    OLDEST_CATEGORY: range(22, 26),
}

KNOWN_AGE_BANDS = range(2, 26)


def first_age(band: int) -> int:
    """Return the lower age bound of a band (bands 2-25 only)."""
    return band - 2 if band < 7 else 5 * (band - 6)


def get_band_midpoint(band: int) -> float:
    """Return the midpoint age of a band (bands 2-24 only)."""
    return (first_age(band) + first_age(band + 1)) / 2


# Abridged life table age groups, keyed by starting age: 0, 1-4, five-year groups up to 80-84, and 85+.
# Every age format that has an age breakdown can be rolled up to these groups.
ABRIDGED_GROUPS = {
    0: (2,),
    1: range(3, 7),
    **{first_age(band): (band,) for band in range(7, 23)},
    85: range(23, 26),
}


def get_band_columns(prefix: str, bands: Sequence[int]) -> list[str]:
    """Return the column names for ``bands``, such as deaths2, deaths3."""
    return [f"{prefix}{band}" for band in bands]


def get_band_columns_by_group(
    prefix: str, grouping: AgeGrouping
) -> dict[str, list[str]]:
    """Map each group's column name (deaths_0, deaths_1 and so on) to its band columns."""
    return {
        f"{prefix}_{index}": get_band_columns(prefix, bands)
        for index, bands in enumerate(grouping.values())
    }


def get_group_columns(prefix: str, grouping: AgeGrouping) -> list[str]:
    """Return the column name of each age group."""
    return list(get_band_columns_by_group(prefix, grouping))


def sum_bands_by_group(prefix: str, grouping: AgeGrouping) -> list[Column]:
    """Return one column per group with the row-wise sum of its numeric band columns, or null if all are null."""
    return alias_columns(
        {
            name: sum_non_null_sql(columns)
            for name, columns in get_band_columns_by_group(prefix, grouping).items()
        }
    )


def map_band_to_category(
    column: str, categories: AgeGrouping, default: str | None = None
) -> Column:
    """Map a band label such as '7' to its category, falling back to ``default`` for unmapped labels."""
    label = col(column)
    cases = [
        when(label.isin([str(band) for band in bands]), name)
        for name, bands in categories.items()
    ]
    return coalesce(*cases, lit(default))

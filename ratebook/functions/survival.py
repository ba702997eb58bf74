"""Life table calculations on an array of death rates, one per abridged age group.

The hazard is assumed constant within each group, and the last group is open-ended.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratebook.functions.ages import ABRIDGED_GROUPS

# Width in years of each age group, excluding the open-ended last one.
GROUP_WIDTHS = [next_age - age for age, next_age in pairwise(ABRIDGED_GROUPS)]


def _closed_groups_sql(rates: str) -> str:
    widths = ", ".join(map(str, GROUP_WIDTHS))
    closed_rates = f"SLICE({rates}, 1, {len(GROUP_WIDTHS)})"
    return f"ZIP_WITH(ARRAY({widths}), {closed_rates}, (width, rate) -> STRUCT(width AS width, rate AS rate))"


def cumulative_hazards(rates: str) -> Column:
    """Return the cumulative hazard at the start of each group. The survival probability is EXP(-hazard)."""
    step_sql = "ARRAY_APPEND(hazards, ELEMENT_AT(hazards, -1) + ages.rate * ages.width)"
    return expr(
        f"AGGREGATE({_closed_groups_sql(rates)}, ARRAY(0D), (hazards, ages) -> {step_sql})"
    )


def _open_group_expectancy_sql(rates: str) -> str:
    return f"TRY_DIVIDE(1, ELEMENT_AT({rates}, -1))"


def _expectancy_step_sql(next_expectancy: str) -> str:
    """Return SQL for life expectancy at the start of the group ``ages``, given ``next_expectancy`` at its end."""
    years_lived_sql = (
        "IF(ages.rate = 0, ages.width, -EXPM1(-ages.rate * ages.width) / ages.rate)"
    )
    return f"{years_lived_sql} + EXP(-ages.rate * ages.width) * {next_expectancy}"


def life_expectancies(rates: str) -> Column:
    """Return the remaining life expectancy at the start of each group; null if the last rate is 0.

    Values are accumulated backwards from the oldest group, so they stay defined even when survival is close to zero.
    """
    step_sql = (
        f"(older, ages) -> ARRAY_PREPEND(older, {_expectancy_step_sql('older[0]')})"
    )
    return expr(
        f"AGGREGATE(REVERSE({_closed_groups_sql(rates)}), ARRAY({_open_group_expectancy_sql(rates)}), {step_sql})"
    )


def expectancy_at_birth(rates: str) -> Column:
    """Return the first element of :func:`life_expectancies` without the cost of building the full array."""
    step_sql = f"(older, ages) -> {_expectancy_step_sql('older')}"
    return expr(
        f"AGGREGATE(REVERSE({_closed_groups_sql(rates)}), {_open_group_expectancy_sql(rates)}, {step_sql})"
    )

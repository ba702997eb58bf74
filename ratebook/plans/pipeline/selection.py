"""Country and year filters for a pipeline run."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from ratebook.sources.tables import SourceTables

REPORT_YEARS = range(2010, 2016)


@dataclass(frozen=True)
class Selection:
    """Filter values, compared as exact strings: '05020' and '2010.0' do not match. None disables a filter."""

    country: str | None = "5020"
    years: Sequence[int | str] | None = REPORT_YEARS
    country_name: str | None = "Australia"

    def has_country(self) -> Column:
        """Return the filter predicate for the ``country`` column."""
        return lit(True) if self.country is None else col("country") == self.country

    def has_year(self) -> Column:
        """Return the filter predicate for the ``year`` column."""
        return (
            lit(True)
            if self.years is None
            else col("year").isin([str(year) for year in self.years])
        )

    def has_name(self, column: str) -> Column:
        """Return the filter predicate for the country name in ``column``. A country code may have several names."""
        return (
            lit(True) if self.country_name is None else col(column) == self.country_name
        )

    def narrow(self, sources: SourceTables) -> SourceTables:
        """Filter the inputs by country and year, so the predicates are pushed down to each scan before any join."""
        is_selected = self.has_country() & self.has_year()
        return SourceTables(
            sources.deaths.filter(is_selected),
            sources.population.filter(is_selected),
            sources.countries.filter(self.has_country()),
        )


DEFAULT_SELECTION = Selection()
SELECT_ALL = Selection(None, None, None)

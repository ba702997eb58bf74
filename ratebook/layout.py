"""File names, column names and keys of the published data."""

BANDS = range(1, 27)
INFANT_BANDS = range(1, 5)
REVISIONS = (10, 9, 8, 7)

# Cause code of the all-causes total row.
ALL_CAUSES = "AAA"

# Bands that each age format (column frmat) leaves empty, because their deaths are counted in a coarser band.
UNUSED_BANDS = {"00": (), "01": (24, 25), "02": (4, 5, 6, 24, 25), "09": range(2, 26)}

# Headers of the published CSV files. Tables use the same names in lower case.
DEATHS_HEADER = (
    *(
        "Country",
        "Admin1",
        "SubDiv",
        "Year",
        "List",
        "Cause",
        "Sex",
        "Frmat",
        "IM_Frmat",
    ),
    *(f"Deaths{band}" for band in BANDS),
    *(f"IM_Deaths{band}" for band in INFANT_BANDS),
)
POPULATION_HEADER = (
    "Country",
    "Admin1",
    "SubDiv",
    "Year",
    "Sex",
    "Frmat",
    *(f"Pop{band}" for band in BANDS),
    "Lb",
)
COUNTRIES_HEADER = ("country", "name")

# Names of the data files in a release; deaths files map to their ICD revision.
ICD10_FILES = tuple(f"Morticd10_part{part}" for part in range(1, 7))
OLDER_DEATHS_FILES = {"MortIcd7": 7, "Morticd8": 8, "Morticd9": 9}
POPULATION_FILE = "pop"
COUNTRIES_FILE = "country_codes"
DEATHS_FILES = {**dict.fromkeys(ICD10_FILES, 10), **OLDER_DEATHS_FILES}
DATA_FILES = (*DEATHS_FILES, POPULATION_FILE, COUNTRIES_FILE)

DEATHS_COLUMNS = [name.lower() for name in DEATHS_HEADER]
POPULATION_COLUMNS = [name.lower() for name in POPULATION_HEADER]

DEATH_BAND_COLUMNS = [f"deaths{band}" for band in BANDS]
INFANT_BAND_COLUMNS = [f"im_deaths{band}" for band in INFANT_BANDS]
COUNT_COLUMNS = DEATH_BAND_COLUMNS + INFANT_BAND_COLUMNS
POPULATION_BAND_COLUMNS = [f"pop{band}" for band in BANDS]

# National rows have null admin1 and subdiv; any other location is a region or a population subgroup.
LOCATION_KEY = ["country", "admin1", "subdiv"]
# Natural key of a deaths row. The source does not enforce uniqueness.
RECORD_KEY = [*LOCATION_KEY, "year", "list", "cause", "sex"]
VALUE_COLUMNS = [name for name in DEATHS_COLUMNS if name not in RECORD_KEY]
# Identifies a report: the rows, across all causes, that a location submitted together.
REPORT_KEY = [*LOCATION_KEY, "year", "list", "sex"]
# Join key between deaths and population.
POPULATION_JOIN_KEY = ["country", "year", "sex"]
# Identifies a release: one site's complete publication for one month.
RELEASE_KEY = ["site_id", "run_date"]

# Columns required for preparation.
REQUIRED_DEATHS_COLUMNS = ["country", "year", "list", "cause", "sex", *COUNT_COLUMNS]
REQUIRED_POPULATION_COLUMNS = [*POPULATION_JOIN_KEY, *POPULATION_BAND_COLUMNS]
REQUIRED_COUNTRIES_COLUMNS = ["country", "name"]
# Preparation ignores these columns, so they are optional in source files.
UNUSED_COLUMNS = ["admin1", "subdiv", "frmat", "im_frmat"]

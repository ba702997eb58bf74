"""Turn published death counts into warehouse tables, reports and models."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratebook.catalog import discover_jobs
from ratebook.errors import MissingFileError, RatebookError
from ratebook.plans.ingest.download import (
    download_archives,
    fetch_pages,
    overwrite_release_partitions,
)
from ratebook.plans.ingest.export import export_release_files
from ratebook.plans.pipeline.aggregate import aggregate
from ratebook.plans.pipeline.batch import BatchRun
from ratebook.plans.pipeline.prepare import DEFAULT_FILE_COUNT, prepare
from ratebook.plans.pipeline.refresh import monthly_refresh
from ratebook.plans.pipeline.releases import prepare_from_archives
from ratebook.plans.pipeline.selection import DEFAULT_SELECTION, SELECT_ALL, Selection
from ratebook.session import build_session
from ratebook.sinks import WarehouseTable, overwrite_parquet
from ratebook.sources.archives import read_archive_folder
from ratebook.sources.csv_folder import read_release_folder
from ratebook.sources.tables import SourceTables, TableFolder
from ratebook.sources.web import RETRY_DELAY_SECONDS, HttpTransport
from ratebook.views import CLEANED_VIEW, register_cleaned_set, register_tables

logger = logging.getLogger(__name__)


def _build_selection(args: argparse.Namespace) -> Selection:
    if args.all:
        return SELECT_ALL
    # The default country name only applies to the default country code; it would filter out any other country.
    default_name = (
        DEFAULT_SELECTION.country_name
        if args.country == DEFAULT_SELECTION.country
        else None
    )
    return Selection(args.country, args.years, args.country_name or default_name)


def _build_warehouse_table(args: argparse.Namespace) -> WarehouseTable:
    return WarehouseTable(args.output, args.format, dict(args.option), args.catalog)


def _read_raw_archives(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    if args.zip_folder:
        return read_archive_folder(spark, args.zip_folder, args.site_id, args.run_date)
    return TableFolder(spark, args.tables).read("raw_archives")


def _load_source_tables(args: argparse.Namespace) -> SourceTables:
    spark = build_session()
    if args.csv_folder:
        return read_release_folder(
            spark,
            args.csv_folder,
            by_position=args.by_position,
            multi_line=args.multi_line,
        )
    return TableFolder(spark, args.tables).checked_sources()


def _write_or_show_result(result_df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        overwrite_parquet(result_df, f"{output_dir}/result")
    else:
        result_df.show(truncate=False)


def _download(args: argparse.Namespace) -> None:
    """Fetch a site's download pages and every archive they link to."""
    sites_df = build_session().createDataFrame(
        [(args.site_id, url) for url in args.url], "site_id bigint, url string"
    )
    tables = TableFolder(sites_df.sparkSession, args.output)
    transport = HttpTransport(retry_delay=args.retry_delay)
    pages_df = fetch_pages(sites_df, args.run_date, transport)
    download_archives(
        pages_df, tables.path("raw_archives"), transport
    ).raise_on_failure()
    overwrite_release_partitions(pages_df, tables.path("download_pages"))


def _export(args: argparse.Namespace) -> None:
    """Export the files of one release to a folder."""
    release_filter = (col("site_id") == args.site_id) & (
        col("run_date") == args.run_date
    )
    if export_release_files(
        _read_raw_archives(args).filter(release_filter), args.output
    ).isEmpty():
        raise MissingFileError(f"Site {args.site_id} has no files for {args.run_date}")


def _prepare(args: argparse.Namespace) -> None:
    """Write the cleaned dataset from Parquet tables or from one release's CSV files."""
    prepare(
        _load_source_tables(args),
        args.output,
        _build_selection(args),
        args.files,
        preview=True,
    )


def _aggregate(args: argparse.Namespace) -> None:
    """Overwrite the warehouse table with percentages computed from a cleaned dataset."""
    aggregate(
        build_session(),
        args.input,
        _build_warehouse_table(args),
        Selection(country_name=args.country_name),
    )


def _batch(args: argparse.Namespace) -> None:
    """Prepare and aggregate in one run, resuming if restarted with the same run id."""
    BatchRun(
        args.run_id,
        _load_source_tables(args),
        args.cleaned,
        _build_warehouse_table(args),
        _build_selection(args),
    ).complete()


def _prepare_archives(args: argparse.Namespace) -> None:
    """Extract, route, validate and prepare every release."""
    prepare_from_archives(_read_raw_archives(args), args.output, _build_selection(args))


def _refresh(args: argparse.Namespace) -> None:
    """Run the monthly batch from archives to the warehouse table."""
    monthly_refresh(
        _read_raw_archives(args),
        args.work,
        _build_warehouse_table(args),
        _build_selection(args),
    )


def _run(args: argparse.Namespace) -> None:
    """Run one job on a folder of tables, and show or save its result."""
    job = discover_jobs()[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        build_session(),
        args.tables,
        **({"output_dir": args.output} if accepts_output_dir else {}),
    )
    _write_or_show_result(result_df, args.output)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables or on a cleaned dataset, and show or save its result."""
    spark = build_session()
    if args.tables:
        register_tables(spark, args.tables)
    if args.cleaned:
        register_cleaned_set(spark, args.cleaned, args.view)
    _write_or_show_result(spark.sql(args.statement), args.output)


def _list(args: argparse.Namespace) -> None:
    """List the jobs available to the 'run' command."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job)}")


def _add_selection_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--country",
        default=DEFAULT_SELECTION.country,
        help="country code (default: %(default)s)",
    )
    parser.add_argument(
        "--years",
        nargs="+",
        default=DEFAULT_SELECTION.years,
        help="default: the report years",
    )
    parser.add_argument(
        "--country-name", help="name to aggregate under, where a code has several"
    )
    parser.set_defaults(all=False)


def _add_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="warehouse table: a folder, or a name with --catalog",
    )
    parser.add_argument(
        "--catalog",
        action="store_true",
        help="save as a table of the session's catalog",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="any Spark data source (default: %(default)s)",
    )
    parser.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of Parquet tables")
    source_group.add_argument("--csv-folder", help="folder of one release's CSV files")
    parser.add_argument(
        "--by-position",
        action="store_true",
        help="stack CSV parts by position, not by name",
    )
    parser.add_argument(
        "--split-files",
        dest="multi_line",
        action="store_false",
        help="split large CSV files; no field may span lines",
    )


def _add_release_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--site-id",
        type=int,
        default=0,
        help="site of a single release (default: %(default)s)",
    )
    month_start = datetime.date.today().replace(day=1)
    parser.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=month_start,
        help="its month",
    )


def _add_archive_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder holding raw_archives.parquet")
    source_group.add_argument(
        "--zip-folder", help="folder holding the ZIP files of a single release"
    )
    _add_release_args(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    download_parser = add_command("download", _download)
    download_parser.add_argument(
        "--url", nargs="+", required=True, help="pages that link to the archives"
    )
    download_parser.add_argument(
        "--output",
        required=True,
        help="folder for the tables download_pages and raw_archives",
    )
    download_parser.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="in seconds"
    )
    _add_release_args(download_parser)

    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "--output",
        required=True,
        help="folder for the release's files and their manifest",
    )
    _add_archive_args(export_parser)

    prepare_parser = add_command("prepare", _prepare)
    _add_source_args(prepare_parser)
    prepare_parser.add_argument(
        "--output", required=True, help="folder of the cleaned set"
    )
    prepare_parser.add_argument(
        "--files", type=int, default=DEFAULT_FILE_COUNT, help="number of output files"
    )
    prepare_parser.add_argument(
        "--all", action="store_true", help="select every country and year"
    )
    _add_selection_args(prepare_parser)

    aggregate_parser = add_command("aggregate", _aggregate)
    aggregate_parser.add_argument(
        "--input", required=True, help="folder of the cleaned set"
    )
    aggregate_parser.add_argument(
        "--country-name",
        default=DEFAULT_SELECTION.country_name,
        help="default: %(default)s",
    )
    _add_table_args(aggregate_parser)

    batch_parser = add_command("batch", _batch)
    batch_parser.add_argument(
        "--run-id", required=True, help="name of this run, such as its month"
    )
    batch_parser.add_argument(
        "--cleaned", required=True, help="folder of the cleaned set"
    )
    _add_source_args(batch_parser)
    _add_table_args(batch_parser)
    _add_selection_args(batch_parser)

    prepare_archives_parser = add_command("prepare-archives", _prepare_archives)
    prepare_archives_parser.add_argument(
        "--output",
        required=True,
        help="folder for the cleaned set and the release report",
    )
    _add_archive_args(prepare_archives_parser)
    _add_selection_args(prepare_archives_parser)

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--work",
        required=True,
        help="folder for the cleaned set and the release report",
    )
    _add_archive_args(refresh_parser)
    _add_table_args(refresh_parser)
    _add_selection_args(refresh_parser)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    run_parser.add_argument(
        "--output", help="folder for the result and whatever else the job writes"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement", help="a query on views named like the tables")
    sql_parser.add_argument("--tables", help="folder of Parquet tables")
    sql_parser.add_argument("--cleaned", help="folder of a cleaned set")
    sql_parser.add_argument(
        "--view",
        default=CLEANED_VIEW,
        help="name of the cleaned set's view (default: %(default)s)",
    )
    sql_parser.add_argument("--output", help="folder for the result")

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if it raises a ``RatebookError``, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    try:
        args.handler(args)
    except RatebookError as exc:
        logger.error("%s", exc)
        return 1
    return 0

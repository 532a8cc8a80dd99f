"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar
from tillstar.operators.calendar import calendar_of
from tillstar.operators.changes import apply_order_updates
from tillstar.operators.star import DATE_TABLE
from tillstar.plans.api_export import describe_exports, export_replies
from tillstar.plans.change_feed import LiveTables, apply_change_feed
from tillstar.plans.clean_layer import (
    build_clean_layer,
    describe_clean_layer,
    staged_shop,
)
from tillstar.plans.dashboard import refresh_dashboard
from tillstar.plans.database_copy import (
    describe_keys,
    export_star,
    export_tables,
    import_staging,
)
from tillstar.plans.database_layers import DatabaseLayers
from tillstar.plans.date_recovery import COMMON_DATE_FORMATS, recover_dates
from tillstar.plans.refresh import LAYERS, Warehouse, refresh_warehouse
from tillstar.plans.release_diff import CHANGES_TABLE, propose_release
from tillstar.plans.sql_script import run_script, load_standard_script
from tillstar.plans.staging_load import describe_load, load_csv_folder
from tillstar.plans.star_build import Release, build_star
from tillstar.reports.facts import StarFacts
from tillstar.reports.months import compare_with_month
from tillstar.schemas import ORDER_COLUMNS
from tillstar.session import build_session, session_settings
from tillstar.sources.catalog import MissingTableError, Namespace, SchemaMismatchError
from tillstar.sources.database import SETTINGS_PREFIX, Database
from tillstar.sources.endpoints import create_http_client, refetch_replies
from tillstar.sources.shop import Shop
from tillstar.streaming import deliveries, ingest, order_feed, payments
from tillstar.streaming.job import StreamJob

EXIT_BAD_INPUT = 1
EXIT_STAR_NOT_PUBLISHED = 3
_MAX_DISPLAY_ROWS = 100
_QUERY_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "reports",
    "analytics",
    "streaming",
    "models",
)

# Each streaming job, made from the shop's tables as streams, the same tables at rest, and the job's folder.
_STREAM_JOBS: dict[str, Callable[[Shop, Shop, str], StreamJob]] = {
    "order-tracking": lambda live, _, folder: order_feed.order_tracking(
        live.order_updates, folder
    ),
    "status-counts": lambda live, _, folder: order_feed.hourly_status_counts(
        live.order_updates, folder
    ),
    "overdue-orders": lambda live, _, folder: order_feed.overdue_orders(
        live.order_updates, folder
    ),
    "payment-totals": lambda live, _, folder: payments.payment_totals(
        live.payments, folder
    ),
    "route-delays": lambda live, stored, folder: deliveries.route_delays(
        live.orders, stored, folder
    ),
    "complaints": lambda live, _, folder: deliveries.late_delivery_complaints(
        live.orders, live.feedback, folder
    ),
}

logger = logging.getLogger(__name__)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries that run on a folder of Parquet extracts: the public functions of the ``queries`` modules."""
    modules = [
        import_module(f"tillstar.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class _Commands:
    """The subcommands. Each method's docstring is its help text, and its result, if any, the exit status."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options

    @property
    def spark(self) -> SparkSession:
        """The running session, or else a new one."""
        return SparkSession.getActiveSession() or build_session(
            self.options.master, dict(self.options.conf)
        )

    def _namespace(self, option: str) -> Namespace:
        name = getattr(self.options, option)
        root = self.options.root
        return Namespace(self.spark, name, f"{root}/{name}" if root else None)

    def _calendar(self) -> Calendar:
        return Calendar(self.options.first_day, self.options.last_day)

    def _database(self) -> Database:
        with session_settings(self.spark, {f"{SETTINGS_PREFIX}url": self.options.url}):
            return Database.from_settings(self.spark)

    def _run_stream(self, job: StreamJob) -> None:
        job.start(self.options.every).awaitTermination()
        logger.info("the tables in %s are up to date", job.folder)

    def _deliver(self, rows: DataFrame) -> None:
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            _show(rows)

    def load(self) -> None:
        """Load every CSV file of a folder into its own staging table, inferring column types."""
        staging = self._namespace("staging")
        columns = load_csv_folder(
            self.options.folder,
            staging,
            files=self.options.file,
            date_formats=self.options.date_format,
        )
        _show(describe_load(staging, columns))

    def recover_dates(self) -> None:
        """Store a table in staging with its dates parsed from a list of spellings, and report which it holds."""
        rows = self.spark.read.parquet(self.options.rows)
        spellings = self.options.date_format or COMMON_DATE_FORMATS
        _show(
            recover_dates(
                rows,
                self.options.columns,
                self._namespace("staging"),
                self.options.table,
                spellings,
            )
        )

    def clean(self) -> None:
        """Rebuild the cleaned layer from staging."""
        cleaned = self._namespace("cleaned")
        build_clean_layer(self._namespace("staging"), cleaned, self._calendar())
        _show(describe_clean_layer(cleaned))

    def star(self) -> int:
        """Build the star from the cleaned layer, and publish it if its keys hold."""
        audit = build_star(self._namespace("cleaned"), self._namespace("star"))
        _show(audit.describe())
        return 0 if audit.passed else EXIT_STAR_NOT_PUBLISHED

    def refresh(self) -> int:
        """Take the seven CSV extracts through to a published star, resuming an interrupted refresh."""
        warehouse = Warehouse(*(self._namespace(layer) for layer in LAYERS))
        result = refresh_warehouse(self.options.folder, warehouse, self._calendar())
        _show(result.describe())
        return 0 if result.audit.passed else EXIT_STAR_NOT_PUBLISHED

    def propose(self) -> int:
        """Rebuild the star from staging, list the orders that change, and publish it if its keys hold."""
        shop = staged_shop(self._namespace("staging"))
        star = self._namespace("star")
        if self.options.updates:
            updates = self.spark.read.parquet(self.options.updates)
            shop = shop.with_tables(
                order_dataset=apply_order_updates(shop.orders, updates)
            )
        audit = propose_release(shop, star)
        _show(star.read(CHANGES_TABLE))
        return 0 if audit.passed else EXIT_STAR_NOT_PUBLISHED

    def compare_months(self) -> None:
        """Compare every month of the published star with a named one, by state, category and payment method."""
        star = Release.published(self._namespace("star")).tables()
        compared = compare_with_month(
            StarFacts(star), self.options.month, calendar_of(star[DATE_TABLE])
        )
        self._deliver(compared.orderBy("YearMonth", "dimension", "member"))

    def sql(self) -> None:
        """Run a SQL script on the published star and store each result."""
        script = (
            Path(self.options.script).read_text(encoding="utf-8")
            if self.options.script
            else load_standard_script()
        )
        results = run_script(
            script,
            self._namespace("star"),
            self._namespace("reports"),
            mysql=self.options.mysql,
        )
        for name, rows in results.items():
            print(name)
            _show(rows)

    def dashboard(self) -> None:
        """Store the data behind every dashboard panel."""
        output = self._namespace("dashboard")
        refresh_dashboard(
            self._namespace("star"),
            self.spark.read.parquet(self.options.coordinates),
            output,
        )
        _show(output.read("kpi_summary"))

    def apply_updates(self) -> None:
        """Merge a delivery of the order change feed into live copies of the orders and the fact."""
        live = LiveTables.in_folder(self.spark, self.options.folder)
        shop = staged_shop(self._namespace("staging"))
        star = Release.published(self._namespace("star")).tables()
        apply_change_feed(
            self.spark.read.parquet(self.options.updates), live, shop, star
        )
        _show(
            live.held_orders.read().selectExpr("count(DISTINCT OrderID) AS held_orders")
        )

    def from_database(self) -> None:
        """Copy tables of a relational database into staging."""
        import_staging(
            self._database(), dict(self.options.tables), self._namespace("staging")
        )

    def to_database(self) -> int:
        """Copy the published star, with its keys, into a relational database, unless a key is violated."""
        database = self._database()
        if not export_star(self._namespace("star"), database):
            return EXIT_STAR_NOT_PUBLISHED
        _show(describe_keys(database))
        return 0

    def database_layers(self) -> None:
        """Rebuild the cleaned schema of a relational database from its staging schema, after loading that if asked."""
        layers = DatabaseLayers(
            self._database(), self.options.staging, self.options.cleaned
        )
        if self.options.data:
            layers.load(
                Shop.from_folder(self.spark, self.options.data), self.options.batches
            )
        layers.clean(self._calendar())
        self._deliver(layers.describe())

    def tables_to_database(self) -> None:
        """Copy staging or cleaned tables into a relational database."""
        export_tables(
            self._namespace("namespace"),
            self.options.tables,
            self._database(),
            append=self.options.append,
        )

    def fetch(self) -> None:
        """Fetch the endpoints named in saved replies again, and store the new replies."""
        saved = self.spark.read.parquet(self.options.replies)
        _show(
            refetch_replies(
                saved,
                create_http_client(self.options.base_url),
                self._namespace("staging"),
            ).drop("body")
        )

    def export_replies(self) -> None:
        """Flatten saved replies into one CSV export per endpoint."""
        summaries = export_replies(
            self.spark.read.parquet(self.options.replies), self.options.folder
        )
        _show(describe_exports(self.spark, self.options.folder, summaries))

    def ingest(self) -> None:
        """Append order CSV files to a typed table as they arrive."""
        job = ingest.create_staging_ingest_job(
            self.spark, self.options.inbox, ORDER_COLUMNS, self.options.folder
        )
        self._run_stream(job)

    def stream(self) -> None:
        """Keep a live table current from Parquet files that arrive in the folders of the input tables."""
        data = self.options.data
        make_job = _STREAM_JOBS[self.options.job]
        job = make_job(
            Shop.streamed_from_folder(self.spark, data),
            Shop.from_folder(self.spark, data),
            self.options.folder,
        )
        self._run_stream(job)

    def query(self) -> None:
        """Run one named query on a folder of Parquet extracts."""
        self._deliver(
            discover_queries()[self.options.name](self.spark, self.options.data)
        )

    def queries(self) -> None:
        """List the named queries."""
        for name, function in sorted(discover_queries().items()):
            print(f"{name:34}{inspect.getdoc(function)}")


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="A marketplace data warehouse on Apache Spark."
    )
    parser.add_argument(
        "--root",
        help="folder under which namespaces are kept (default: Spark's warehouse folder)",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, namespaces: Sequence[str] = (), **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subcommands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name, meaning in positionals.items():
            subparser.add_argument(name, help=meaning)
        for name in namespaces:
            subparser.add_argument(
                f"--{name}",
                default=name,
                metavar="NAMESPACE",
                help="default: %(default)s",
            )
        return subparser

    extracts = "folder of <table>.parquet extracts"
    replies = "Parquet table of saved replies"
    job_folder = "folder for the job's checkpoint and tables"
    load = command(_Commands.load, ["staging"], folder="landing folder")
    load.add_argument(
        "--file",
        action="append",
        help="load only this file, or this export made of parts",
    )
    load.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further spelling, such as MM/dd/yyyy",
    )
    recovery = command(
        _Commands.recover_dates,
        ["staging"],
        rows="Parquet table",
        table="name to store it under",
    )
    recovery.add_argument("columns", nargs="+", help="text columns that hold dates")
    recovery.add_argument(
        "--date-format",
        action="append",
        help="a spelling, tried in order (default: seven common)",
    )
    clean = command(_Commands.clean, ["staging", "cleaned"])
    command(_Commands.star, ["cleaned", "star"])
    refresh = command(_Commands.refresh, LAYERS, folder="landing folder")
    proposal = command(_Commands.propose, ["staging", "star"])
    proposal.add_argument(
        "--updates", help="Parquet table of order updates to merge in first"
    )
    months = command(
        _Commands.compare_months,
        ["star"],
        month="the month to compare with, as yyyy-MM",
    )
    sql = command(_Commands.sql, ["star", "reports"])
    sql.add_argument("--script", help="default: the twelve standard reports")
    sql.add_argument(
        "--mysql",
        action="store_true",
        help="compare text and read time keys as MySQL does",
    )
    command(
        _Commands.dashboard,
        ["star", "dashboard"],
        coordinates="Parquet table of state coordinates",
    )
    command(
        _Commands.apply_updates,
        ["staging", "star"],
        updates="Parquet table of updates",
        folder="live tables",
    )
    url = f"JDBC address; other options come from the {SETTINGS_PREFIX}* settings"
    importing = command(_Commands.from_database, ["staging"], url=url)
    importing.add_argument(
        "tables", type=_key_and_value, nargs="+", metavar="TABLE=SLICE_COLUMN"
    )
    command(_Commands.to_database, ["star"], url=url)
    layers = command(_Commands.database_layers, ["staging", "cleaned"], url=url)
    layers.add_argument(
        "--data", help=f"{extracts} that replace the staging tables first"
    )
    layers.add_argument(
        "--batches",
        type=int,
        default=2,
        help="transactions per loaded table (default: %(default)s)",
    )
    exporting = command(
        _Commands.tables_to_database,
        url=url,
        namespace="namespace that holds the tables",
    )
    exporting.add_argument("tables", nargs="+")
    exporting.add_argument(
        "--append",
        action="store_true",
        help="add to the database's tables, not replace them",
    )
    command(
        _Commands.fetch,
        ["staging"],
        replies=replies,
        base_url="address that endpoint names are appended to",
    )
    command(_Commands.export_replies, replies=replies, folder="output folder")
    arriving = command(
        _Commands.ingest, inbox="folder that files are moved into", folder=job_folder
    )
    stream = command(_Commands.stream)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("data", help=extracts)
    stream.add_argument("folder", help=job_folder)
    query = command(_Commands.query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the queries command",
    )
    query.add_argument("data", help=extracts)
    command(_Commands.queries)
    for subparser in (months, layers, query):
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    for subparser in (clean, refresh, layers):
        subparser.add_argument(
            "--first-day", type=date.fromisoformat, default=DEFAULT_CALENDAR.first_day
        )
        subparser.add_argument(
            "--last-day", type=date.fromisoformat, default=DEFAULT_CALENDAR.last_day
        )
    for subparser in (arriving, stream):
        subparser.add_argument(
            "--every",
            help="keep running at an interval such as '1 minute' (default: catch up and stop)",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        return options.run(_Commands(options)) or 0
    except (FileNotFoundError, MissingTableError, SchemaMismatchError) as problem:
        logger.error("%s", problem)
        return EXIT_BAD_INPUT

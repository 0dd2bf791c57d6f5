"""Deploy, load and report on a lakehouse that monitors the tenants of a reporting platform."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenantlens import queries
from tenantlens.functions.times import date_range
from tenantlens.plans.deployment.connections import CONNECTION_NAMES, ServiceAddress
from tenantlens.plans.deployment.job import Deployment
from tenantlens.plans.loads.activities import ACTIVITIES, ActivityLoad
from tenantlens.plans.loads.job import (
    EXTRACT_LOADS,
    get_load_status,
    run_loads,
    build_lakehouse_source,
)
from tenantlens.plans.loads.paged import TENANT_SETTINGS, TenantSettingLoad
from tenantlens.plans.publishing import (
    attach_lakehouse,
    publish_reports,
    superseded_folders,
)
from tenantlens.plans.reports.model import publish_model
from tenantlens.plans.reports.scheduled import run_schedule
from tenantlens.session import build_session
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.tables import SOURCE_FORMATS, Source
from tenantlens.streaming.job import FEEDS

# The options that several commands share.
OPTIONS = {
    "source": {"help": "folder of the source tables"},
    "lakehouse": {"help": "folder of the lakehouse"},
    "database": {"help": "its catalog database", "default": "monitoring"},
    "first-day": {"help": "such as 2025-03-31", "type": date.fromisoformat},
    "last-day": {"help": "which is included", "type": date.fromisoformat},
}


def deploy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the requests that install or upgrade every target workspace."""
    addresses = {
        name: ServiceAddress(*address) for name, *address in options.connection
    }
    lake = _create_lakehouse(spark, options)
    names = options.connection_names
    deployment = Deployment(lake, options.source, addresses, names, options.models)
    summary = deployment.run()
    if options.create_tables:
        deployment.create_tables()
    _show(summary.groupBy("outcome").count())


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the extracts into the raw and curated layers."""
    _show(
        run_loads(
            _create_lakehouse(spark, options),
            options.source,
            options.initial,
            options.extracts,
        )
    )


def schedule(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all extracts, update the summaries, and store the report on a period."""
    lake = _create_lakehouse(spark, options)
    period = _get_date_range(options)
    _show(run_schedule(lake, options.source, period[0], len(period)))


def reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a range of days of the tenant settings by what the source has for them now."""
    lake = _create_lakehouse(spark, options)
    TenantSettingLoad(lake, options.source).reload(_get_date_range(options))
    TENANT_SETTINGS.publish(lake)


def model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the curated tables as facts and dimensions."""
    publish_model(_create_lakehouse(spark, options))


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that no table uses any more, one per line."""
    for folder in superseded_folders(_create_lakehouse(spark, options)):
        print(folder)


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the days whose raw activities are not all either curated or in quarantine."""
    days = ActivityLoad(_create_lakehouse(spark, options), options.source).reconcile()
    _show(days.where("unaccounted != 0").orderBy("day"))


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload a range of days of the curated activities from the raw layer."""
    lake = _create_lakehouse(spark, options)
    ActivityLoad(lake, options.source).rebuild(options.first_day, options.last_day)
    ACTIVITIES.publish(lake)


def status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how far each extract is loaded, what is waiting and what was set aside."""
    _show(get_load_status(_create_lakehouse(spark, options), options.source))


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a landing folder."""
    feed = FEEDS[options.feed](_create_lakehouse(spark, options), options.source)
    feed.start(
        options.landing, options.format, options.every, publish=True
    ).awaitTermination()
    _show(feed.result())


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the results of queries as tables of the lakehouse, for dashboards to read."""
    reports = [getattr(queries, name) for name in options.names]
    publish_reports(_create_lakehouse(spark, options), _source(spark, options), reports)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the lakehouse's tables."""
    lake = _create_lakehouse(spark, options)
    attach_lakehouse(lake)
    spark.catalog.setCurrentDatabase(lake.database)
    _show_or_write(spark.sql(options.statement), options.output)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query over the source tables, or a report over what a lakehouse holds."""
    rows = getattr(queries, options.name)(
        spark, _source(spark, options), **options.parameters
    )
    _show_or_write(rows, options.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenantlens", description=__doc__)
    parser.add_argument("--master", help="Spark master URL; by default the launcher's")
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, needs: str, takes: str = ""
    ) -> argparse.ArgumentParser:
        """`needs` and `takes` name the shared options that are required and optional."""
        arguments = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        arguments.set_defaults(action=action)
        for name in [*needs.split(), *takes.split(), "database"]:
            arguments.add_argument(
                f"--{name}", required=name in needs.split(), **OPTIONS[name]
            )
        return arguments

    arguments = command(deploy, "source lakehouse")
    arguments.add_argument(
        "--connection",
        required=True,
        action="append",
        nargs=3,
        metavar=("NAME", "BASE_URL", "AUDIENCE"),
        help="once for each of the two connections",
    )
    arguments.add_argument(
        "--connection-names",
        nargs=2,
        default=CONNECTION_NAMES,
        help=f"in the order of the manifest; by default {CONNECTION_NAMES}",
    )
    arguments.add_argument(
        "--models", nargs="*", help="to rebind and refresh; by default all"
    )
    arguments.add_argument(
        "--create-tables", action="store_true", help="also run the table DDL"
    )

    arguments = command(load, "source lakehouse")
    arguments.add_argument(
        "--initial", action="store_true", help="ignore the high-water marks"
    )
    arguments.add_argument(
        "--extracts", nargs="+", choices=EXTRACT_LOADS, default=EXTRACT_LOADS
    )

    for action in (schedule, rebuild, reload):
        command(action, "source lakehouse first-day last-day")
    for action in (reconcile, status):
        command(action, "source lakehouse")
    for action in (model, superseded):
        command(action, "lakehouse")

    arguments = command(stream, "source lakehouse")
    arguments.add_argument("feed", choices=FEEDS)
    arguments.add_argument(
        "--landing", required=True, help="folder in which new files arrive"
    )
    arguments.add_argument("--format", choices=SOURCE_FORMATS, default="parquet")
    arguments.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )

    arguments = command(publish, "lakehouse", takes="source first-day last-day")
    arguments.add_argument("names", nargs="+", choices=queries.QUERIES, metavar="name")

    output_help = "new folder for all rows, as Parquet; by default the first are shown"
    arguments = command(sql, "lakehouse")
    arguments.add_argument("statement")
    arguments.add_argument("--output", help=output_help)

    arguments = command(query, "", takes="source lakehouse first-day last-day")
    arguments.add_argument("name", choices=queries.QUERIES, metavar="name")
    arguments.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    arguments.add_argument("--output", help=output_help)
    arguments.epilog = "queries:\n" + "\n".join(map(_describe, queries.QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        _validate_options(options)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(options.master)
    _set_up_logging(spark)
    options.action(spark, options)


def _set_up_logging(spark: SparkSession) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenantlens").setLevel(logging.INFO)
    # This class warns, with a stack trace, about every path that is a pattern.
    noisy = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        noisy, "ERROR"
    )


def _validate_options(options: argparse.Namespace) -> None:
    """Find what is wrong with the options before a session is started."""
    first_day, last_day = (
        getattr(options, name, None) for name in ("first_day", "last_day")
    )
    if (first_day is None) != (last_day is None) or first_day and first_day > last_day:
        raise ValueError(
            "give --first-day and --last-day together, the first not after the last"
        )
    if first_day and options.action in (query, publish) and options.source:
        raise ValueError(
            "days can be chosen only from a lakehouse, so leave out --source"
        )

    if options.action is deploy:
        if {name for name, *_ in options.connection} != set(options.connection_names):
            raise ValueError(
                f"give --connection for each of {options.connection_names}"
            )
    elif options.action is query:
        if not options.source and not options.lakehouse:
            raise ValueError("give --source or --lakehouse")
        readers = _get_parameter_parsers(options.name)
        options.parameters = {}
        for name, _, text in (setting.partition("=") for setting in options.set):
            if name not in readers:
                raise ValueError(
                    f"{options.name} takes only the parameters {list(readers)}"
                )
            options.parameters[name] = readers[name](text)


def _get_parameter_parsers(name: str) -> dict[str, Callable[[str], object]]:
    """The parameters of a query that can be given as text, each with how to read it."""
    by_type = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: _instant,
        Sequence[datetime]: lambda text: [_instant(part) for part in text.split(",")],
    }
    parameters = inspect.signature(getattr(queries, name)).parameters.values()
    settable = [
        parameter for parameter in parameters if parameter.annotation in by_type
    ]
    return {parameter.name: by_type[parameter.annotation] for parameter in settable}


def _instant(text: str) -> datetime:
    """An ISO time, which is in UTC unless it says otherwise."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _describe(name: str) -> str:
    purpose = inspect.getdoc(getattr(queries, name)).splitlines()[0]
    return f"  {name}({', '.join(_get_parameter_parsers(name))})\n      {purpose}"


def _get_date_range(options: argparse.Namespace) -> list[date] | None:
    if options.first_day is None:
        return None
    return date_range(
        options.first_day, (options.last_day - options.first_day).days + 1
    )


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    return options.source or build_lakehouse_source(
        _create_lakehouse(spark, options), _get_date_range(options)
    )


def _create_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, options.lakehouse, options.database)


def _show(rows: DataFrame) -> None:
    rows.show(truncate=60)


def _show_or_write(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        _show(rows)

"""The command line: `python -m grainhouse COMMAND --source FOLDER --warehouse FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grainhouse.catalog import get_all_queries
from grainhouse.functions.dates import ONE_DAY
from grainhouse.operators.constraints import ConstraintViolation
from grainhouse.plans.actors.loads import (
    backfill_actors,
    read_credits,
    rebuild_history,
    restate_history,
)
from grainhouse.plans.games.loads import load_game_facts
from grainhouse.plans.graph.loads import load_edges, load_vertices
from grainhouse.plans.graph.merging import merge_games, split_by_season
from grainhouse.plans.graph.tables import EDGE_TYPES
from grainhouse.plans.runs import loads, reports
from grainhouse.plans.runs.progress import Run
from grainhouse.plans.runs.standard_reports import REPORTS, build_standard_reports
from grainhouse.plans.traffic.erasure import erase_users
from grainhouse.plans.traffic.exports import read_export_status, load_export
from grainhouse.plans.traffic.landing import land_events
from grainhouse.session import build_session, build_local_session
from grainhouse.sources.raw import EVENT_LOG, Sources
from grainhouse.sources.tables import MissingSnapshot, Warehouse
from grainhouse.streaming.jobs import JOBS
from grainhouse.streaming.runner import LostCheckpoint

_log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 40
_MAX_COLUMN_WIDTH = 60

# A command takes its options and, by name, `sources`, a `warehouse` or both. It does its work and
# returns a result to print, or None if it stopped before its end.
Command = Callable[..., DataFrame | None]


def rebuild(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame | None:
    """Rebuild all ten warehouse tables. After a stop, the same command goes on with the unfinished ones."""
    finished = loads.rebuild_warehouse(
        sources, warehouse, options.through, options.max_loads
    )
    return (
        reports.count_table_rows(warehouse, loads.WAREHOUSE_TABLES)
        if finished
        else None
    )


def land(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """File the events that arrived on a range of days in the warehouse's event log, each under its own day."""
    log = land_events(
        sources.read("web_events"), warehouse, options.first, options.last
    )
    return reports.count_table_rows(warehouse, [log.spec])


def daily(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame | None:
    """Load a range of days into the five activity tables, skipping the loads that this run has finished."""
    run = Run(warehouse, options.run, options.max_loads)
    ready = not options.seed or loads.seed_daily_tables(
        sources, run, options.first - ONE_DAY
    )
    finished = ready and loads.run_daily(sources, run, options.first, options.last)
    return reports.compute_daily_totals(warehouse, options.last) if finished else None


def yearly(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame | None:
    """Load a range of years into the actor dimension and its history, skipping finished loads."""
    run = Run(warehouse, options.run, options.max_loads)
    ready = not options.seed or loads.seed_yearly_tables(
        sources, run, options.first - 1
    )
    finished = ready and loads.run_yearly(sources, run, options.first, options.last)
    return (
        reports.compute_yearly_totals(warehouse, options.first, options.last)
        if finished
        else None
    )


def backfill_days(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Load or reload a range of days into the five activity tables at once, for instance for late events."""
    loads.backfill_daily_tables(sources, warehouse, options.first, options.last)
    return reports.compute_daily_totals(warehouse, options.last)


def backfill_years(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Load or reload a range of years into the actor dimension at once."""
    actors = backfill_actors(
        read_credits(sources), warehouse, options.first, options.last
    )
    return reports.count_table_rows(warehouse, [actors.spec])


def history(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Rebuild the actors' type-2 history up to a cutoff year."""
    return reports.count_table_rows(
        warehouse,
        [rebuild_history(read_credits(sources), warehouse, options.through).spec],
    )


def restate(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Correct the stored history for the credits that were listed since a day."""
    changes = restate_history(
        read_credits(sources), warehouse, options.listed_since, options.through
    )
    return changes.groupBy("change").count()


def facts(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Rebuild the player-game fact table."""
    return reports.count_table_rows(
        warehouse, [load_game_facts(sources, warehouse).spec]
    )


def graph(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Reload the property graph's vertices and the chosen types of edges."""
    tables = load_vertices(sources, warehouse), load_edges(
        sources, warehouse, options.edges
    )
    return reports.count_table_rows(warehouse, [table.spec for table in tables])


def merge_season(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Merge the games of one season into the stored property graph."""
    _, season = split_by_season(sources, options.season)
    return merge_games(season, warehouse).groupBy("type", "outcome").count()


def export(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Load a text export of events, quarantining the lines that cannot be read."""
    load_export(sources.read("event_export"), warehouse, options.name)
    return read_export_status(warehouse, options.name).groupBy("status").count()


def stream(
    sources: Sources, warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Run a streaming job on the files that arrive in a folder, or first replay the stored source through it."""
    job = JOBS[options.job]
    if options.replay:
        job.replay(sources, warehouse)
    else:
        job.start(
            options.inbox, sources, warehouse, options.every, options.max_files
        ).awaitTermination()
    return job.read(warehouse).selectExpr(
        f"'{job.name}' AS table_name", "count(*) AS row_count"
    )


def report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Answer standard reports from the stored tables alone."""
    return build_standard_reports(warehouse, options.only, options.day, options.actor)


def erase(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Erase users from the event log and from every period of the user tables."""
    return erase_users(warehouse, warehouse.spark.read.parquet(options.users))


def query(sources: Sources, options: argparse.Namespace) -> DataFrame:
    """Run one of the library's queries."""
    return get_all_queries()[options.name](sources.spark, sources.folder)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands and their options."""
    parser = argparse.ArgumentParser(
        prog="grainhouse", description="Dimensional and fact modelling on Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine, tuned for small data"
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, resumable: bool = False, reads_events: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command, landed=False)
        needs = inspect.signature(command).parameters
        if "sources" in needs:
            options.add_argument(
                "--source", required=True, help="the folder of the raw sources"
            )
        if "warehouse" in needs:
            options.add_argument(
                "--warehouse", required=True, help="the folder of the tables"
            )
        options.add_argument(
            "--output",
            help="a new folder for the whole result; by default its first rows are shown",
        )
        if reads_events:
            options.add_argument(
                "--landed",
                action="store_true",
                help="read the events from the warehouse's event log",
            )
        if resumable:
            options.add_argument(
                "--max-loads", type=int, help="stop after this many loads"
            )
        return options

    _add_cutoff_argument(add(rebuild, resumable=True, reads_events=True))
    _add_range_arguments(add(land), date.fromisoformat)
    for run, backfill, period in (
        (daily, backfill_days, date.fromisoformat),
        (yearly, backfill_years, int),
    ):
        running = _add_range_arguments(
            add(run, resumable=True, reads_events=run is daily), period
        )
        running.add_argument(
            "--run",
            default=run.__name__,
            help="progress is kept by this name; a new one reloads",
        )
        running.add_argument(
            "--seed",
            action="store_true",
            help="first build the period before from all earlier data",
        )
        _add_range_arguments(add(backfill, reads_events=run is daily), period)
    _add_cutoff_argument(add(history))
    _add_cutoff_argument(add(restate)).add_argument(
        "--listed-since", type=date.fromisoformat, required=True
    )
    add(facts)
    add(graph).add_argument(
        "--edges", nargs="+", choices=EDGE_TYPES, default=EDGE_TYPES
    )
    add(merge_season).add_argument("--season", type=int, required=True)
    add(export).add_argument(
        "--name",
        required=True,
        help="tells this export's line numbers from those of others",
    )
    streaming = add(stream)
    streaming.add_argument("job", choices=sorted(JOBS))
    feed = streaming.add_mutually_exclusive_group(required=True)
    feed.add_argument("--inbox", help="the folder in which Parquet files arrive")
    feed.add_argument(
        "--replay", action="store_true", help="feed the job the whole stored source"
    )
    streaming.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    streaming.add_argument("--max-files", type=int, help="the most files in one batch")
    reporting = add(report)
    reporting.add_argument("--only", nargs="+", choices=REPORTS, default=REPORTS)
    reporting.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the snapshot of the bitmasks; by default the newest",
    )
    reporting.add_argument(
        "--actor",
        help="the actorid whose history is shown; by default the most credited",
    )
    add(erase).add_argument(
        "--users",
        required=True,
        help="a Parquet table with the user_id of each user to erase",
    )
    add(query).add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def _add_range_arguments(
    options: argparse.ArgumentParser, period: Callable[[str], date | int]
) -> argparse.ArgumentParser:
    options.add_argument("--first", type=period, required=True)
    options.add_argument("--last", type=period, required=True)
    return options


def _add_cutoff_argument(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
    options.add_argument(
        "--through",
        type=int,
        required=True,
        help="the last year of the actors' history",
    )
    return options


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a command. The exit status is 0 when it is done, 1 if a load was refused, and 3 if loads remain."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if "first" in options and options.first > options.last:
        parser.error("--first must not be later than --last")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grainhouse").setLevel(logging.INFO)
    spark = spark or (build_local_session() if options.local else build_session())
    try:
        result = options.command(options=options, **_build_inputs(spark, options))
    except (ConstraintViolation, LostCheckpoint, MissingSnapshot) as refusal:
        _log.error("refused: %s", refusal)
        return 1
    if result is None:
        _log.info("stopped with loads remaining; repeat the command to go on")
        return 3
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=_MAX_COLUMN_WIDTH)
    return 0


def _build_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Sources | Warehouse]:
    inputs = {}
    if "warehouse" in options:
        inputs["warehouse"] = Warehouse(spark, options.warehouse)
    if "source" in options:
        log = inputs["warehouse"].for_reading(EVENT_LOG) if options.landed else None
        if log is not None and not log.folder.exists():
            raise MissingSnapshot(f"{EVENT_LOG.name} has not been landed")
        inputs["sources"] = Sources(spark, options.source, log)
    return inputs

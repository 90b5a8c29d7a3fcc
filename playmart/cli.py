"""The command line: ``python -m playmart COMMAND``, or the same under ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmart.config import Config
from playmart.incremental.daily_plays import refresh_summary
from playmart.incremental.deliveries import (
    FAILED_DELIVERIES,
    FINISHED_DELIVERIES,
    catch_up,
    upsert_batches_atomically,
)
from playmart.incremental.rematch import rematch
from playmart.plans.full_load import load_tables, run_load
from playmart.plans.reports import run_reports
from playmart.plans.staging import FILE_LOADS, load_files_atomically, replay_rejected
from playmart.plans.star import summarize_row_counts, build_star
from playmart.registry import QUERIES
from playmart.schema import ALL_TABLES, LAYERS, STAGING_EVENTS, STAGING_LAYER
from playmart.session import build_session, create_literal_df
from playmart.sources import listing, store
from playmart.sources.inputs import Inputs
from playmart.sources.lines import read_lines, stream_lines
from playmart.sources.mapping import event_paths
from playmart.streaming.ingest import load_events
from playmart.streaming.jobs import STREAM_NAMES, build_stream_job
from playmart.upkeep.erasure import erase_users
from playmart.upkeep.export import export_star
from playmart.warehouse import MissingTable, Warehouse, WriteConflict, scratch_scope

log = logging.getLogger("playmart")


class Commands:
    """One method per command. The rows that a method returns are shown, or written as Parquet."""

    def __init__(self, spark: SparkSession, config: Config, options: Namespace) -> None:
        self.spark = spark
        self.config = config
        self.options = options

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.config.required("warehouse"))

    @property
    def inputs(self) -> Inputs:
        return Inputs(
            self.spark, self.config.data or self.warehouse.root, self.config.warehouse
        )

    def load(self) -> DataFrame | None:
        """Load the raw sources into staging and the star schema, or finish an interrupted load."""
        if self.options.until:
            return load_tables(self.warehouse, self.config, self.options.until)
        return run_load(self.spark, self.config)

    def load_files(self) -> DataFrame:
        """Load into staging only those event files that have no bad line."""
        lines = read_lines(self.spark, self.config.required("events"))
        load_files_atomically(
            self.warehouse, lines, event_paths(self.spark, self.config.event_mapping)
        )
        return self.warehouse.table(FILE_LOADS).read()

    def replay(self) -> DataFrame:
        """Load the refused event lines again through a mapping file, and count those still refused."""
        replay_rejected(
            self.warehouse, event_paths(self.spark, self.config.event_mapping)
        )
        refused = self.warehouse.table(STAGING_EVENTS).refused()
        return refused.groupBy("refusal.column_name", "refusal.reason").count()

    def transform(self) -> DataFrame:
        """Fill the star schema from the staging tables as they are."""
        warehouse = self.warehouse
        events, catalogue = (warehouse.table(spec).read() for spec in STAGING_LAYER)
        build_star(warehouse, events, catalogue, strict=self.config.strict)
        return summarize_row_counts(warehouse)

    def report(self) -> DataFrame:
        """Run the four reports on the loaded tables."""
        return run_reports(self.warehouse)

    def create(self) -> None:
        """Create the absent tables of a layer."""
        self.warehouse.create_tables(LAYERS[self.options.layer])

    def drop(self) -> None:
        """Drop the tables of a layer."""
        self.warehouse.drop_tables(LAYERS[self.options.layer])

    def reset(self) -> None:
        """Leave the tables of a layer existing and empty."""
        self.warehouse.reset_tables(LAYERS[self.options.layer])

    def deliveries(self) -> DataFrame:
        """Apply the deliveries in the data folder that the star schema has not taken yet."""
        catch_up(self.warehouse, self.inputs)
        return self.warehouse.table(FINISHED_DELIVERIES).read()

    def upsert_plays(self) -> DataFrame:
        """Upsert each new delivery into the fact alone, whole or not at all, and show those that failed."""
        inputs, warehouse = self.inputs, self.warehouse
        upsert_batches_atomically(
            warehouse, inputs["staging_songs"], inputs["event_batches"]
        )
        return warehouse.table(FAILED_DELIVERIES).read()

    def rematch(self) -> None:
        """Fill in the ids of plays whose titles were delivered only after they were loaded."""
        rematch(
            self.warehouse, self.inputs["staging_songs"], self.inputs["song_batches"]
        )

    def summarise(self) -> None:
        """Bring the daily summary in step with the fact table."""
        refresh_summary(self.warehouse)

    def watch(self) -> None:
        """Load event log files into staging as they land."""
        lines = stream_lines(self.spark, self.config.required("events"))
        job = load_events(
            self.warehouse, lines, event_paths(self.spark, self.config.event_mapping)
        )
        job.start(self.options.every).awaitTermination()

    def stream(self) -> None:
        """Keep a table current from the delivered events in the data folder."""
        job = build_stream_job(self.options.name, self.warehouse, self.inputs)
        job.start(self.options.every).awaitTermination()

    def tables(self) -> DataFrame:
        """List the warehouse's tables with their rows and columns."""
        return self.warehouse.inventory(table.spec for table in self.warehouse.tables())

    def read(self) -> DataFrame:
        """Read a table, or the rows that it refused."""
        table = self.warehouse.open(self.options.table)
        return table.refused() if self.options.refused else table.read()

    def sql(self) -> DataFrame:
        """Answer a SQL query over the warehouse's tables."""
        return self.warehouse.sql(self.options.query)

    def export(self) -> DataFrame:
        """Publish the star schema as a new edition of plain Parquet files, and show its manifest."""
        return export_star(self.warehouse, self.options.folder)

    def erase(self) -> None:
        """Erase users from every table, and print the older folders that must be deleted to finish."""
        users = create_literal_df(
            self.spark,
            [{"user_id": user} for user in self.options.user_ids],
            "user_id bigint",
        )
        for folder in erase_users(self.warehouse, users):
            print(folder)

    def compact(self) -> None:
        """Fold earlier amendments into their tables, which makes reading them cheaper."""
        for table in self.warehouse.tables():
            table.compact()

    def unused(self) -> None:
        """Print the folders that no table needs any more."""
        for table in self.warehouse.tables(dropped_too=True):
            for folder in table.unused_folders(3600 * self.options.retain_hours):
                print(folder)

    def manifest(self) -> DataFrame:
        """List the files under a folder, or count them, without opening any."""
        objects = store.list_objects(self.spark, self.options.folder)
        return (
            listing.count_objects(objects)
            if self.options.count
            else listing.manifest(objects)
        )

    def fetch(self) -> DataFrame:
        """Gather the lines of one source's many small files into an archive that loads can read."""
        files = listing.manifest(store.list_objects(self.spark, self.options.folder))
        wanted = files.filter(files.loadable & (files.prefix == self.options.prefix))
        return store.fetch_lines(wanted, self.options.folder)

    def query(self) -> DataFrame:
        """Run a named query on the data folder or, if none is set, on the warehouse."""
        query = QUERIES[self.options.name]
        given = vars(self.options)
        arguments = {name: given[name] for name in ("cutoff", "strict") if given[name]}
        if unknown := arguments.keys() - inspect.signature(query).parameters.keys():
            raise ValueError(
                f"{self.options.name} has no option {', '.join(sorted(unknown))}"
            )
        return query(self.spark, self.inputs.data_dir, **arguments)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument("--config", metavar="FILE", help="TOML file of settings")
    shared.add_argument("--warehouse", metavar="FOLDER", help="overrides the setting")
    shared.add_argument("--data", metavar="FOLDER", help="overrides the setting")
    shared.add_argument(
        "--output", metavar="FOLDER", help="write the result there as Parquet"
    )
    parser = ArgumentParser(
        prog="playmart", description="A warehouse for listening logs."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        text = _get_doc_summary(method)
        added = commands.add_parser(name, help=text, description=text, parents=[shared])
        added.set_defaults(run=method)
        return added

    load = command(Commands.load)
    transform = command(Commands.transform)
    load.add_argument(
        "--until", choices=[spec.name for spec in ALL_TABLES], help="stop after it"
    )
    load.add_argument(
        "--drop-after", action="store_true", help="drop all tables at the end"
    )
    for writer in (load, transform):
        writer.add_argument(
            "--strict", action="store_true", help="fail on a refused row"
        )
    command(Commands.report)
    command(Commands.sql).add_argument("query")
    command(Commands.load_files)
    command(Commands.replay).add_argument(
        "--event-mapping", metavar="FILE", help="overrides the setting"
    )
    for method in (
        Commands.deliveries,
        Commands.upsert_plays,
        Commands.rematch,
        Commands.summarise,
    ):
        command(method)
    for method in (Commands.create, Commands.drop, Commands.reset):
        command(method).add_argument("--layer", choices=LAYERS, default="all")
    watch = command(Commands.watch)
    stream = command(Commands.stream)
    stream.add_argument("name", choices=STREAM_NAMES)
    for follower in (watch, stream):
        follower.add_argument(
            "--every", metavar="INTERVAL", help='keep running, e.g. "1 minute"'
        )
    for method in (Commands.tables, Commands.compact):
        command(method)
    command(Commands.unused).add_argument(
        "--retain-hours", type=float, default=0, help="spare recent ones"
    )
    command(Commands.export).add_argument("folder")
    command(Commands.erase).add_argument(
        "user_ids", type=int, nargs="+", metavar="USER_ID"
    )
    read = command(Commands.read)
    read.add_argument("table")
    read.add_argument("--refused", action="store_true")
    manifest = command(Commands.manifest)
    manifest.add_argument("folder")
    manifest.add_argument("--count", action="store_true")
    fetch = command(Commands.fetch)
    fetch.add_argument("folder", help="the folder that holds log_data and song_data")
    fetch.add_argument("prefix", choices=["log_data", "song_data"])
    query = command(Commands.query)
    query.add_argument(
        "--strict", action="store_true", help="for loads: fail on a refused row"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="for predictions: YYYY-MM-DD"
    )
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if the settings, the data or the tables made it fail."""
    options = _build_parser().parse_args(arguments)
    if options.run is None:
        print(
            "\n".join(
                f"{name:28}{_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        config = Config.from_file(options.config) if options.config else Config()
        config = config.overridden_by(vars(options))
        spark = build_session(f"playmart {options.run.__name__}", config.spark)
        with scratch_scope(spark):
            result = options.run(Commands(spark, config, options))
            if result is not None and options.output:
                result.write.parquet(options.output)
            elif result is not None:
                result.show(50, truncate=80)
    except (
        ValueError,
        AnalysisException,
        FileNotFoundError,
        MissingTable,
        WriteConflict,
    ) as failure:
        log.error("%s", failure)
        return 1
    return 0

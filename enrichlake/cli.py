"""Run the lake, the live enrichment or any other job from the command line."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from enrichlake.catalog import JOBS
from enrichlake.deployment import Deployment
from enrichlake.live import LIVE_TABLES
from enrichlake.operators.messages import decode, parse
from enrichlake.plans.enrichment import publish_table
from enrichlake.plans.incremental import IncrementalLake
from enrichlake.plans.medallion import STAGES, Lake
from enrichlake.schemas import RESULT_COLUMNS
from enrichlake.scratch import temporary_folder
from enrichlake.sources import files
from enrichlake.sources.landing import read_declared
from enrichlake.streaming.bootstrap import BootstrappedAverages
from enrichlake.streaming.dead_letters import replay_dead_letters
from enrichlake.streaming.decoding import start_read_back
from enrichlake.streaming.enrichment import (
    start_enrichment,
    start_refreshing_enrichment,
)
from enrichlake.streaming.runner import Runner, await_all


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command, using the standard Spark configuration sources."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("enrichlake").setLevel(logging.INFO)
    args.action(
        SparkSession.builder.appName(f"enrichlake {args.command}").getOrCreate(), args
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over a folder of Parquet tables."""
    _write_or_show(JOBS[args.job](spark, args.data), args)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the bronze, silver and gold layers from CSV files in the landing zone."""
    lake = replace(
        Lake.under(spark, args.root, args.landing), infer_types=not args.declared_types
    )
    run_dir = args.run_id and f"{args.root}/runs/{args.run_id}"
    for stage in [args.hop] if args.hop else STAGES:
        for df in lake.run_hop(stage, run_dir).values():
            df.show(args.show, truncate=False)


def _update_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the silver and gold tables of an incremental lake."""
    lake = IncrementalLake(spark, args.root)
    if args.load:
        lake.load(*map(spark.read.parquet, args.load))
    if args.add:
        lake.add_results(read_declared(spark, args.add, RESULT_COLUMNS))
    if args.replace:
        lake.replace_contests(read_declared(spark, args.replace, RESULT_COLUMNS))
    if args.bio_changes:
        lake.apply_bio_changes(spark.read.parquet(args.bio_changes))
    _write_or_show(lake.gold.read(), args)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the results table to the input topic."""
    deployment = Deployment.load(spark, args.deployment)
    publish_table(deployment.source_table("results"), deployment.topic("input_topic"))


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute running averages of the input topic and write each snapshot to a topic and table."""
    if args.publish:
        _publish(spark, args)
    deployment = Deployment.load(spark, args.deployment)
    topic = deployment.topic("input_topic")
    sink = deployment.snapshot_sink()
    read_bios = partial(deployment.source_table, "bios")
    if args.fixed_bios:
        start_query = start_enrichment
        bios = read_bios()
        checkpoint_name = "enrichment"
    else:
        start_query = start_refreshing_enrichment
        bios = read_bios
        checkpoint_name = "refreshing-enrichment"
    runner = Runner(deployment.checkpoint(checkpoint_name), args.interval)
    decoder = decode if args.lossless else parse
    writer = sink.writer_for(spark, runner)
    limit = deployment.folder_limit("input_topic")
    start_query(
        topic, bios, writer, runner, sink.rules, decoder, limit
    ).awaitTermination()


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like enrich, but bootstrap from the results table and apply messages as upserts."""
    deployment = Deployment.load(spark, args.deployment)
    runner = Runner(deployment.checkpoint("bootstrapped-enrichment"), args.interval)
    averages = BootstrappedAverages(spark, f"{runner.checkpoint}/tables")
    results, bios = map(deployment.source_table, ("results", "bios"))
    writer = deployment.snapshot_sink().writer_for(spark, runner)
    averages.start(
        deployment.topic("input_topic"), results, bios, writer, runner
    ).awaitTermination()


def _read_output_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the output topic, writing all rows to files or printing the first rows."""
    topic = Deployment.load(spark, args.deployment).topic("output_topic")
    if args.output and not args.checkpoint and files.exists(spark, args.output):
        raise FileExistsError(
            f"{args.output} exists; appending to it needs its --checkpoint"
        )
    file_options = {"sink_format": args.format, "path": args.output}
    sink_options = file_options if args.output else {"numRows": args.show}
    with temporary_folder(spark, "checkpoint") as temp_dir:
        start_read_back(
            topic, Runner(args.checkpoint or temp_dir), **sink_options
        ).awaitTermination()


def _stream_live_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream updates into a live table from its topic."""
    deployment = Deployment.load(spark, args.deployment)
    table = LIVE_TABLES[args.table]
    await_all(table.start(deployment, args.folder, args.interval))
    table.read(spark, args.folder).show(truncate=False)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the current rows of a live table, or export them to plain Parquet."""
    _write_or_show(LIVE_TABLES[args.table].read(spark, args.folder), args)


def _replay_dead_letters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish recoverable dead-letter messages to the retry topic."""
    deployment = Deployment.load(spark, args.deployment)
    dlq_df = LIVE_TABLES["dead-letters"].read(spark, args.folder)
    replay_dead_letters(
        dlq_df, deployment.source_table("bios"), deployment.topic("retry_topic")
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="enrichlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` knows.")

    deployment_parser = argparse.ArgumentParser(add_help=False)
    deployment_parser.add_argument(
        "--deployment", required=True, help="TOML file of topics and tables"
    )
    interval_parser = argparse.ArgumentParser(add_help=False)
    interval_parser.add_argument(
        "--interval",
        help="time between batches, such as '5 seconds'; without it, drain and stop",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the rows; without it, they are shown"
    )
    live_table_parser = argparse.ArgumentParser(add_help=False)
    live_table_parser.add_argument("table", choices=LIVE_TABLES)
    live_table_parser.add_argument(
        "--folder", required=True, help="folder of the live table"
    )

    def add_command(name: str, action, *parents) -> argparse.ArgumentParser:
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run_job, output_parser)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data", required=True, help="folder that holds <table>.parquet")

    lake = add_command("lake", _build_lake)
    lake.add_argument("--root", required=True, help="folder of the layers")
    lake.add_argument(
        "--landing", help="folder of <table>/*.csv; default <root>/landing"
    )
    lake.add_argument("--hop", choices=STAGES, help="run only this hop")
    lake.add_argument(
        "--run-id", help="a failed run resumes when given the same id again"
    )
    lake.add_argument(
        "--declared-types", action="store_true", help="skip the inference pass"
    )
    lake.add_argument(
        "--show", type=int, default=5, help="rows to print of each written table"
    )

    update = add_command("update", _update_lake, output_parser)
    update.add_argument(
        "--root", required=True, help="folder of the lake, not shared with `lake`"
    )
    update.add_argument(
        "--load", nargs=2, metavar=("RESULTS", "BIOS"), help="build from Parquet"
    )
    update.add_argument(
        "--add", help="folder of CSV results to add, unless silver has them"
    )
    update.add_argument(
        "--replace", help="folder of CSV results that replace whole contests"
    )
    update.add_argument("--bio-changes", help="Parquet table of bio changes to apply")

    add_command("publish", _publish, deployment_parser)
    enrich = add_command("enrich", _enrich, deployment_parser, interval_parser)
    enrich.add_argument(
        "--publish", action="store_true", help="publish the results table first"
    )
    enrich.add_argument(
        "--fixed-bios", action="store_true", help="read the bios only at the start"
    )
    enrich.add_argument(
        "--lossless", action="store_true", help="decode escapes, do not strip them"
    )
    add_command("bootstrap", _bootstrap, deployment_parser, interval_parser)
    read_back = add_command(
        "read-back", _read_output_topic, deployment_parser, output_parser
    )
    read_back.add_argument(
        "--format", default="parquet", help="file format of --output"
    )
    read_back.add_argument(
        "--checkpoint", help="folder by which a rerun adds only what is new"
    )
    read_back.add_argument("--show", default="50", help="rows to print of each batch")

    add_command(
        "follow",
        _stream_live_table,
        live_table_parser,
        deployment_parser,
        interval_parser,
    )
    add_command("export", _export, live_table_parser, output_parser)
    replay = add_command("replay", _replay_dead_letters, deployment_parser)
    replay.add_argument(
        "--folder", required=True, help="folder of the live table dead-letters"
    )
    return parser

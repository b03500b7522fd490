"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealscope.plans import (
    acquisitions,
    loading,
    mesh_jobs,
    quality,
    quick_import,
    runs,
    views,
)
from dealscope.plans.monitoring import databases, exchange_rates, hosts
from dealscope.queries import all_queries
from dealscope.session import build_session
from dealscope.sources.clustering import cluster_tables
from dealscope.sources.csv_files import CsvFiles
from dealscope.sources.exports import write_dataset
from dealscope.sources.ply import PlyModels
from dealscope.sources.tables import VentureTables, read_meshes
from dealscope.sources.warehouse import Warehouse
from dealscope.streaming import rates, rounds, samples
from dealscope.streaming.feeds import Feed

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_SAMPLE_STREAMS = {
    "ingest": samples.ingest_samples,
    "current": samples.track_current_values,
    "rates": rates.track_counter_rates,
    "cpu": rates.track_host_cpu,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dealscope").setLevel(logging.INFO)
    result = args.job(build_session(), args)
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one named query on a data folder."""
    result = all_queries()[args.name](spark, args.data)
    return write_dataset(result, args.output, args.name) if args.output else result


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into a schema. Repeat a delivery's name to resume it."""
    report = loading.load_folder(
        spark, args.folder, args.schema, args.delivery, args.strict, args.location
    )
    if args.strict and (failed := report.filter("status = 'failed'").first()):
        raise SystemExit(
            f"{failed.table_name}.csv: the record at line {failed.first_bad_record} is malformed"
        )
    return report


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine the malformed records of a folder of CSV files, without loading anything."""
    return loading.validate_delivery(
        CsvFiles.from_folder(spark, args.folder), args.output
    )


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import CSV files unchecked, with inferred types."""
    return quick_import.import_csv_folder(spark, args.folder, args.output, args.files)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a few rows of each reported table."""
    for name, rows in quality.preview_tables(
        _read_tables(spark, args), args.rows
    ).items():
        print(name)
        rows.show(args.rows)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows, dangling references and missing values of all eleven loaded tables."""
    return quality.audit_schema(_read_tables(spark, args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the tables and their views."""
    views.publish(_read_tables(spark, args))
    return spark.sql(args.statement)


def _analytics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the quality checks and analyses, and export three CSV reports."""
    return runs.run_analytics(_read_tables(spark, args), args.output)


def _charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data of all charts and report sheets."""
    return runs.run_chart_report(_read_tables(spark, args), args.output)


def _cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write copies of the tables that are laid out for lookups."""
    return cluster_tables(_read_tables(spark, args), args.output)


def _odds(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score each company's chance of having been acquired, with a new or a saved model."""
    job = (
        acquisitions.train_acquisition_odds
        if args.train
        else acquisitions.score_acquisition_odds
    )
    return write_dataset(
        job(_read_tables(spark, args), args.output), args.output, "acquisition_scores"
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh a dashboard from a Parquet table of samples."""
    stored = samples.read_dashboard_samples(spark, args.samples, args.end)
    if args.name == "db":
        return databases.dashboard(stored, args.output, args.end, args.database)
    if args.name == "host":
        return hosts.dashboard(stored, args.output, args.end, args.instance)
    return exchange_rates.dashboard(stored, args.output, args.end, args.currencies)


def _stream_samples(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from arriving Parquet files of samples."""
    _SAMPLE_STREAMS[args.name](spark, _build_feed(args), args.table).awaitTermination()


def _stream_rounds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge arriving Parquet files of funding-round records into a schema."""
    rounds.load_rounds(
        _build_feed(args), Warehouse.for_schema(spark, args.schema, args.location)
    ).awaitTermination()


def _import_ply(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a folder of PLY files into mesh tables."""
    return mesh_jobs.import_ply(
        PlyModels.from_folder(spark, args.folder, args.lenient), args.output
    )


def _export_ply(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each mesh or point cloud of a data folder as a PLY file."""
    if args.clouds:
        return mesh_jobs.export_clouds(
            spark.read.parquet(f"{args.data}/cloud_points.parquet"), args.output
        )
    return mesh_jobs.export_ply(read_meshes(spark, args.data), args.output)


def _meshes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, pose, halve and colour every mesh."""
    return mesh_jobs.process_meshes(
        read_meshes(spark, args.data), args.output, args.axis, args.keep
    )


def _voxels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn every mesh into a point cloud and a voxel grid."""
    return mesh_jobs.mesh_surface_voxels(
        read_meshes(spark, args.data), args.output, args.seed, args.voxel_size
    )


def _mesh_stages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pose, sample, voxelise, halve and colour every mesh, saving each stage as PLY files."""
    meshes = read_meshes(spark, args.data)
    return mesh_jobs.run_mesh_stages(
        meshes, args.output, args.axis, args.keep, args.seed, args.voxel_size
    )


def _read_tables(spark: SparkSession, args: argparse.Namespace) -> VentureTables:
    if args.data:
        return VentureTables.from_folder(spark, args.data)
    if args.location:
        Warehouse.for_schema(spark, args.schema, args.location)
    return VentureTables.from_schema(spark, args.schema)


def _build_feed(args: argparse.Namespace) -> Feed:
    return Feed(args.folder, args.checkpoint, args.every, args.files_per_batch)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealscope")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Job, *positionals: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        word = job.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(word, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        if names:
            options.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for positional in positionals:
            options.add_argument(positional)
        return options

    command(_query, "data", names=sorted(all_queries())).add_argument(
        "--output", help="folder to save the result in"
    )

    load = command(_load, "folder", "schema", "delivery")
    load.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first file with a malformed record",
    )
    command(_validate, "folder", "output")
    command(_import_csv, "folder", "output").add_argument(
        "--files", nargs="+", help="default: the venture files"
    )

    odds = command(_odds, "output")
    odds.add_argument(
        "--train", action="store_true", help="fit and save the model first"
    )
    reporting = [odds, command(_preview), command(_audit), command(_sql, "statement")]
    reporting += [command(job, "output") for job in (_analytics, _charts, _cluster)]
    for options in reporting:
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="a folder of <table>.parquet data sets")
        source.add_argument("--schema", help="a catalog schema")

    dashboard = command(_dashboard, "samples", "output", names=["db", "host", "fx"])
    dashboard.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="UTC unless stated; default: the newest sample",
    )
    dashboard.add_argument("--database")
    dashboard.add_argument("--instance")
    dashboard.add_argument("--currencies", nargs="+", default=exchange_rates.CURRENCIES)

    stream_rounds = command(_stream_rounds, "folder", "schema", "checkpoint")
    for options in (
        command(
            _stream_samples, "folder", "table", "checkpoint", names=[*_SAMPLE_STREAMS]
        ),
        stream_rounds,
    ):
        options.add_argument(
            "--every",
            type=int,
            help="seconds between batches; default: stop when caught up",
        )
        options.add_argument("--files-per-batch", type=int)
    for options in (load, stream_rounds, *reporting):
        options.add_argument(
            "--location", help="the schema's folder, if the catalog does not know it"
        )

    import_ply = command(_import_ply, "folder", "output")
    import_ply.add_argument(
        "--lenient",
        action="store_true",
        help="accept point clouds and 'uchar uint' face lists",
    )
    command(_export_ply, "data", "output").add_argument(
        "--clouds", action="store_true", help="instead of the meshes"
    )
    meshes, voxels, stages = (
        command(job, "data", "output") for job in (_meshes, _voxels, _mesh_stages)
    )
    for options in (meshes, stages):
        options.add_argument("--axis", choices=["x", "y", "z"], default="y")
        options.add_argument("--keep", choices=["left", "right"], default="left")
    for options in (voxels, stages):
        options.add_argument("--seed", type=int, default=0)
        options.add_argument(
            "--voxel-size", type=float, help="default: 1/120 of each mesh's diagonal"
        )
    return parser

"""The command line: one command for each whole job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from rainloom.columns import CORE_MEASURES, NUMERIC_COLUMNS
from rainloom.operators.readings import to_readings
from rainloom.plans import studies
from rainloom.plans.explore import explore
from rainloom.plans.feature_sets import N_MEMORY_FEATURES, full_bank_matrix
from rainloom.plans.ingest import ReadingArchive, ingest_files
from rainloom.plans.preprocess import (
    FILLS,
    INPUT_FORMATS,
    Preprocessing,
    read_observations,
    run_preprocessing,
)
from rainloom.plans.refresh import refresh_memory_features
from rainloom.session import build_session
from rainloom.sources.splits import read_prepared

_RESULT_ROWS_SHOWN = 50


def _build_preprocessing_config(args: argparse.Namespace) -> Preprocessing:
    # A network that is studied on other measures need not have all the usual sensors.
    required = NUMERIC_COLUMNS if args.measures == CORE_MEASURES else ()
    return Preprocessing(
        args.stations, args.keep, args.test_size, args.fill, required, args.measures
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read station CSV files into a typed table, setting bad lines aside."""
    ingest_files(spark, args.input, args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert station CSV files into an archive of clean readings."""
    archive = ReadingArchive(spark, args.output)
    if args.observations:
        archive.initialize(to_readings(read_observations(spark, args.observations)))
    archive.merge(args.input)


def _preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw observations into gap-free, labelled and scaled train and test series."""
    run_preprocessing(
        spark, args.input, args.output, _build_preprocessing_config(args), args.format
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tables of the exploration study."""
    explore(
        read_observations(spark, args.input, args.format),
        args.output,
        _build_preprocessing_config(args),
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the experiments of a mode on prepared data, resuming after a stop."""
    options = (
        args.bank,
        args.memory_features,
        args.measures,
        not args.untimed,
        args.recall,
    )
    results = studies.compare_feature_sets(
        spark, args.mode, args.input, args.output, *options
    )
    results.show(_RESULT_ROWS_SHOWN, truncate=False)


def _baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the baseline study on a labelled train file and a labelled test file."""
    studies.labelled_files_study(spark, args.input, args.output, args.measures).show(
        _RESULT_ROWS_SHOWN, truncate=False
    )


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from raw observations to the results of three feature sets."""
    results = studies.raw_to_results(
        spark, args.input, args.output, _build_preprocessing_config(args), args.format
    )
    results.show(_RESULT_ROWS_SHOWN, truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or extend a stored matrix of weather-memory features."""
    refresh_memory_features(*read_prepared(spark, args.input), args.output, args.since)


def _bank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the matrix of the full bank's significant features."""
    full_bank_matrix(
        *read_prepared(spark, args.input, args.measures), measures=args.measures
    ).save(args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rainloom", description="Next-hour rain studies on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job, reads: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        options.add_argument("input", help=reads)
        options.add_argument("output", help="the folder to write into")
        if job in (_preprocess, _compare, _baseline, _study, _bank):
            options.add_argument(
                "--measures",
                nargs="+",
                help="the measures to study (default: the nine core ones)",
            )
        options.set_defaults(job=job, measures=CORE_MEASURES)
        return options

    command(_ingest, "a CSV file or a folder of them")
    merge = command(
        _merge, "a folder of CSV files whose names start with their delivery number"
    )
    merge.add_argument(
        "--observations", help="the table that a new archive starts from"
    )

    defaults = Preprocessing()
    for job in (_preprocess, _explore, _study):
        raw = command(job, "the raw observations")
        raw.add_argument("--format", choices=INPUT_FORMATS, default="parquet")
        raw.add_argument("--stations", nargs="+", help="station codes (default: all)")
        raw.add_argument(
            "--keep",
            type=float,
            default=defaults.keep_fraction,
            help="latest share of readings to use",
        )
        raw.add_argument(
            "--test-size",
            type=float,
            default=defaults.test_size,
            help="latest share of hours to test on",
        )
        raw.add_argument("--fill", choices=list(FILLS), default=defaults.fill)

    compare = command(_compare, "the folder of prepared data")
    compare.add_argument("--mode", choices=list(studies.MODES), required=True)
    compare.add_argument(
        "--bank",
        choices=list(studies.BANKS),
        default="both",
        help="for the mode 'baseline'",
    )
    compare.add_argument("--memory-features", type=int, default=N_MEMORY_FEATURES)
    compare.add_argument(
        "--untimed",
        action="store_true",
        help="fit all models side by side, without their seconds",
    )
    compare.add_argument(
        "--recall",
        type=float,
        help="search neighbours approximately, finding this share of them",
    )
    command(_baseline, "the folder that holds train_labelled and test_labelled")
    refresh = command(_refresh, "the folder of prepared data")
    refresh.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="no new hour or label is older than this",
    )
    command(_bank, "the folder of prepared data")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rainloom").setLevel(logging.INFO)
    args.job(build_session(args.master), args)

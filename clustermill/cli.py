"""The command line: cluster a folder of measurement files, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from clustermill import workflows
from clustermill.functions.kernels import EUCLIDEAN, METRICS
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.agreement import cross_tabulate
from clustermill.operators.seeding import PLUSPLUS, PORTABLE, RANDOM
from clustermill.plans.catalog import get_all_jobs
from clustermill.session import get_session
from clustermill.sources.models import get_fit_parameters, save_model
from clustermill.sources.versioned import write_table

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clustermill").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clustermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    cluster_parser = add_command("cluster", _run_clustering)
    compare_parser = add_command("compare", _run_comparison)
    for subparser in (cluster_parser, compare_parser):
        subparser.add_argument(
            "files", help="folder of headerless comma-separated text files"
        )
        subparser.add_argument(
            "output", help="folder for the results and the quarantine"
        )
        subparser.add_argument("-k", type=int, required=True, help="number of clusters")
        subparser.add_argument(
            "--dim", type=int, help="number of features (default: the commonest)"
        )
        subparser.add_argument("--metric", choices=METRICS, default=EUCLIDEAN)
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    cluster_parser.add_argument(
        "--seeding", choices=(PLUSPLUS, RANDOM, PORTABLE), default=PLUSPLUS
    )
    cluster_parser.add_argument(
        "--score-on", choices=workflows.SPACES, default=workflows.SCALED
    )
    cluster_parser.add_argument(
        "--silhouette",
        choices=workflows.SILHOUETTES,
        default=workflows.ESTIMATED,
        help="a bounded one is within 0.025 of the exact one, which takes quadratic time",
    )
    compare_parser.add_argument(
        "--runs", type=int, default=20, help="fits per configuration"
    )

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "settings",
        nargs="*",
        type=_parse_setting,
        metavar="name=value",
        help="such as k=5",
    )
    run_parser.add_argument(
        "--save", metavar="folder", help="write the whole result there as Parquet"
    )
    return parser


def _run_clustering(options: argparse.Namespace) -> None:
    """Load, scale and cluster measurement files; save the model and each point's cluster."""
    spark = get_session()
    clustering = workflows.cluster_files(
        spark,
        options.files,
        options.output,
        options.k,
        seed=options.seed,
        seeding=options.seeding,
        metric=options.metric,
        dim=options.dim,
    )
    fit = clustering.fit
    save_model(spark, f"{options.output}/model", fit.model, get_fit_parameters(fit))
    results_df = _save(clustering.results(), f"{options.output}/results")
    cross_tabulate(results_df).orderBy("quantity", ascending=False).show(PREVIEW_ROWS)
    scores = clustering.scores(options.score_on, options.silhouette)
    print(f"Davies-Bouldin index: {scores.davies_bouldin}")
    print(f"{options.silhouette.capitalize()} pooled silhouette: {scores.silhouette}")


def _run_comparison(options: argparse.Namespace) -> None:
    """Compare seeding and scaling on measurement files over repeated fits."""
    spark = get_session()
    points_df, dim = workflows.load_points(
        spark, options.files, options.output, options.dim
    )
    runs_df = workflows.compare_configs(
        points_df,
        dim,
        options.k,
        metrics=[options.metric],
        runs=options.runs,
        seed=options.seed,
    )
    saved_df = _save(runs_df, f"{options.output}/runs")
    saved_df.select(
        "config", "mean_davies_bouldin", "mean_fit_seconds"
    ).distinct().show()


def _list_jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a ready-made job and show its first rows."""
    spark = get_session()
    result_df = get_all_jobs()[options.job](
        spark, options.data_dir, **dict(options.settings)
    )
    (_save(result_df, options.save) if options.save else result_df).show(PREVIEW_ROWS)


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _save(df: DataFrame, output_dir: str) -> DataFrame:
    table = write_table(df, output_dir)
    print(f"Wrote {table.latest()}")
    return table.read()

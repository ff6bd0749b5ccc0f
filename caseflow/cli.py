"""Command-line interface. See ``python -m caseflow --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.jobs import JOBS
from caseflow.operators.gates import QualityGateError
from caseflow.plans.bronze.load import append_page_files
from caseflow.plans.bronze.quality import capture_summary
from caseflow.plans.gold import tables as gold_tables
from caseflow.plans.gold.quality import check_baseline
from caseflow.plans.questions.report import (
    ANSWERS,
    QuestionUnavailableError,
    run_question,
    publish_answers,
)
from caseflow.plans.refresh import LAYERS, TABLES, LayerNotReadyError, refresh
from caseflow.session import Job, build_session
from caseflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 on a failed quality gate, an incomplete layer or a missing mart, and 0 on success."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseflow").setLevel(logging.INFO)
    try:
        options.command(options)
    except (QualityGateError, LayerNotReadyError, QuestionUnavailableError) as error:
        log.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caseflow", description="Lifecycle analytics for insolvency court cases."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, reads_input: bool = False, uses_warehouse: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if reads_input:
            subparser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
        if uses_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
            subparser.add_argument(
                "--database",
                help="catalog database for them; by default named after the folder",
            )
        return subparser

    add_command("jobs", _list_jobs)
    refresh_parser = add_command(
        "refresh", _refresh, reads_input=True, uses_warehouse=True
    )
    refresh_parser.add_argument(
        "--layer", choices=LAYERS, help="rebuild this layer only"
    )
    land_parser = add_command("land", _ingest, uses_warehouse=True)
    land_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder tribunal=<court> per court",
    )
    land_parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="ISO time with offset; by default now",
    )
    land_parser.add_argument(
        "--page-per-file",
        action="store_true",
        help="a file is one page, not one page per line",
    )
    add_command("report", _report, uses_warehouse=True)
    ask_parser = add_command("ask", _answer_question, uses_warehouse=True)
    ask_parser.add_argument(
        "question",
        choices=ANSWERS,
        metavar="question",
        help=f"one of {', '.join(ANSWERS)}",
    )
    add_command("check", _check, uses_warehouse=True)
    sql_parser = add_command("sql", _sql, uses_warehouse=True)
    sql_parser.add_argument("statement")
    add_command("describe", _describe, uses_warehouse=True).add_argument(
        "table", choices=TABLES
    )
    run_parser = add_command("run", _run, reads_input=True)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'caseflow jobs' lists"
    )
    run_parser.add_argument(
        "--location",
        help="lasting folder for a job that stores tables or keeps a checkpoint",
    )
    for subparser in (ask_parser, sql_parser, run_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; by default its start is printed",
        )
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs that 'run' accepts; an asterisk marks those that write tables."""
    lines = (
        f"{name:30} {'*' if _writes_tables(job) else ' '} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    print("\n".join(lines))


def _refresh(options: argparse.Namespace) -> None:
    """Process landed search responses through all layers, resuming an interrupted run."""
    refresh(_build_warehouse(options), options.input, options.layer)


def _ingest(options: argparse.Namespace) -> None:
    """Append newly landed page files to the raw table, skipping files already ingested."""
    load_time = options.load_time or datetime.now(UTC)
    raw_df = append_page_files(
        _build_warehouse(options), options.landing, load_time, options.page_per_file
    )
    _write_or_show(
        capture_summary(raw_df).orderBy(F.desc("total_processos"), "tribunal_origem")
    )


def _report(options: argparse.Namespace) -> None:
    """Answer the research questions from the stored mart and publish the result tables."""
    metrics_df = publish_answers(_build_warehouse(options))
    for row in metrics_df.collect():
        print(*row, sep="\t")


def _answer_question(options: argparse.Namespace) -> None:
    """Answer one research question from the stored mart."""
    _write_or_show(
        run_question(_build_warehouse(options), options.question), options.output
    )


def _check(options: argparse.Namespace) -> None:
    """Fail if a key metric from the last refresh deviates from its baseline."""
    check_baseline(_build_warehouse(options).read(gold_tables.QUALITY))


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement on the stored tables."""
    warehouse = _build_warehouse(options)
    warehouse.expose(TABLES.values())
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _describe(options: argparse.Namespace) -> None:
    """Print the columns, comments and location of a stored table."""
    _write_or_show(_build_warehouse(options).describe(TABLES[options.table]))


def _run(options: argparse.Namespace) -> None:
    """Run a single job on the input tables."""
    job = JOBS[options.job]
    if options.location and not _writes_tables(job):
        raise SystemExit(f"{options.job} stores no tables, so it takes no --location")
    job_kwargs = {"location": options.location} if options.location else {}
    result = job(build_session(), options.input, **job_kwargs)
    _write_or_show(
        result if options.output else result.orderBy(*result.columns),
        options.output,
        widest_cell=60,
    )


def _write_or_show(
    df: DataFrame, output_path: str | None = None, widest_cell: int = 0
) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=widest_cell)


def _writes_tables(job: Job) -> bool:
    return "location" in inspect.signature(job).parameters


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.database)

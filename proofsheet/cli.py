"""Command-line interface: ``python -m proofsheet JOB INPUT OUTPUT``."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from proofsheet.plans import (
    citation_jobs,
    intake_jobs,
    literature_jobs,
    review_file_jobs,
    sheet_jobs,
    snapshot_jobs,
)
from proofsheet.queries.registry import QUERIES
from proofsheet.session import build_session
from proofsheet.sinks.tables import write_table
from proofsheet.sources.tables import RawTables, Tables
from proofsheet.streaming import literature_feeds, sheet_feeds

JOBS = {
    "curate": sheet_jobs.curate,
    "curate-workbooks": snapshot_jobs.curate_workbooks,
    "curate-csv-snapshots": snapshot_jobs.curate_csv_snapshots,
    "explain-snapshots": snapshot_jobs.explain_snapshots,
    "audit": sheet_jobs.audit_sheet,
    "reaudit": sheet_jobs.reaudit_sheet,
    "reconcile": sheet_jobs.reconcile_sheet,
    "restore": sheet_jobs.restore_sheet,
    "catalog": sheet_jobs.build_catalog,
    "missing-codes": sheet_jobs.export_missing_codes,
    "missing-comments": sheet_jobs.export_missing_comments,
    "merge-worklists": sheet_jobs.merge_worklists,
    "publish": sheet_jobs.publish_release,
    "inspect-downloads": intake_jobs.inspect_downloads,
    "load-workbook-sheets": intake_jobs.load_workbook_sheets,
    "load-csv-sheets": intake_jobs.load_csv_sheets,
    "load-baseline-files": intake_jobs.load_baseline_files,
    "load-side-sheets": intake_jobs.load_side_sheets,
    "load-search-exports": intake_jobs.load_search_exports,
    "load-tagged-exports": review_file_jobs.load_tagged_records,
    "load-tagged-dump": intake_jobs.load_tagged_dump,
    "load-review-sheets": review_file_jobs.load_review_sheets,
    "screen-exports": review_file_jobs.screen_exports,
    "update-corpus": review_file_jobs.update_corpus,
    "audit-identifiers": citation_jobs.audit_identifiers,
    "backfill-identifiers": citation_jobs.backfill_identifiers,
    "review-literature": literature_jobs.review_literature,
    "run-saved-searches": literature_jobs.run_saved_searches,
    "pool-searches": literature_jobs.pool_searches,
    "track-screening": literature_jobs.track_screening,
    "new-literature": literature_jobs.export_new_literature,
    "fit-term-weights": literature_jobs.fit_term_weights,
    "model-abstracts": literature_jobs.model_abstracts,
    "model-titles": literature_jobs.model_titles,
    "store-review-model": literature_jobs.store_review_model,
    "apply-review-model": literature_jobs.apply_review_model,
    "score-later-articles": literature_jobs.score_later_articles,
    "find-topics": literature_jobs.find_topics,
}

STREAMING_JOBS = {
    "follow-sheet": sheet_feeds.current_sheet,
    "follow-alerts": sheet_feeds.revision_alerts,
    "follow-table-status": sheet_feeds.table_status,
    "follow-activity": sheet_feeds.daily_activity,
    "follow-inbox": literature_feeds.search_inbox,
    "follow-screening": literature_feeds.article_status,
}

# Distinct from exit codes 1 and 2, which Python uses for uncaught exceptions and usage errors.
EXIT_RULE_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    return args.run(args)


def _run_job(args: argparse.Namespace) -> int:
    if args.raw or args.split_csv:
        tables = RawTables(
            build_session(),
            args.input,
            results=args.results,
            line_breaks_in_cells=not args.split_csv,
        )
    else:
        tables = Tables(build_session(), args.input, results=args.results)
    result = JOBS[args.command](tables, args.output)
    print(json.dumps({"failed_rule": result.failed_rule, **result.figures}))
    if result.failed_rule is None:
        return 0
    print(
        f"The rule {result.failed_rule} failed; the findings are in {args.output}.",
        file=sys.stderr,
    )
    return EXIT_RULE_FAILED


def _run_streaming_job(args: argparse.Namespace) -> int:
    stream = STREAMING_JOBS[args.command](
        Tables(build_session(), args.input, args.files_per_batch), args.output
    )
    if args.every:
        stream.follow(args.every).awaitTermination()
    else:
        stream.drain()
    return 0


def _run_query(args: argparse.Namespace) -> int:
    write_table(
        QUERIES[args.name](build_session(), args.input), f"{args.output}/{args.name}"
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="proofsheet", description="Curate measurement tables with Spark."
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, doc: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        summary = doc.partition("\n")[0]
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        return command

    for name, job in JOBS.items():
        command = add_command(name, job.__doc__, _run_job)
        command.add_argument(
            "--raw",
            action="store_true",
            help="read CSV files and workbooks instead of Parquet",
        )
        command.add_argument(
            "--split-csv",
            action="store_true",
            help="like --raw, for large CSV without cell breaks",
        )
        command.add_argument(
            "--results",
            metavar="FOLDER",
            help="prefer the tables that earlier jobs wrote there",
        )
    for name, streaming_job in STREAMING_JOBS.items():
        command = add_command(name, streaming_job.__doc__, _run_streaming_job)
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "30 seconds", say',
        )
        command.add_argument(
            "--files-per-batch",
            metavar="N",
            type=int,
            help="take at most N new files at a time",
        )
    query = add_command("query", "Store the result of a ready-made query.", _run_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )

    for command in commands.choices.values():
        command.add_argument("input", help="the folder that holds the input tables")
        command.add_argument("output", help="the folder to write below")
    return parser

"""Command-line interface with one subcommand per job. Run it with ``python -m leadloom`` or ``spark-submit``."""

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadloom import schemas
from leadloom import vocabulary as V
from leadloom.functions.domains import COMPOUND_SUFFIXES
from leadloom.functions.names import DUPLICATE_THRESHOLD
from leadloom.operators.discovery import MAX_RESULTS
from leadloom.operators.generation import (
    Generator,
    recorded_answers,
    make_row_wise_model,
)
from leadloom.plans import cycle, draft, enrich, insert, repair, reports, scout, updates
from leadloom.runtime import build_session, create_local_relation
from leadloom.sources.exports import export_new_table
from leadloom.sources.ledger import LEADS_TABLE, Ledger
from leadloom.sources.models import create_chat_writer
from leadloom.sources.store import ConcurrentUpdateError, Version
from leadloom.sources.tables import read_parquet
from leadloom.streaming.crawl import start_enrich, start_fetch_health
from leadloom.streaming.drafts import start_draft_outbox
from leadloom.streaming.feeds import StreamConfig
from leadloom.streaming.outcomes import start_funnel, start_reply_timeouts, start_track
from leadloom.streaming.scout import start_scout

PREVIEW_ROWS = 50

# A command returns a DataFrame to preview on the console, or None.
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _load_leads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load complete lead rows into the ledger, creating it if needed and enforcing its constraints."""
    leads_df = read_parquet(spark, args.leads, schemas.LEADS)
    return _count_reject_reasons(
        Ledger(spark, args.ledger).load(leads_df, args.run_id), "load_rejects"
    )


def _load_search_results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw JSON Lines search results into a clean table, quarantining malformed lines."""
    results_df = scout.load_search_results(
        spark, **_select_args(args, "landed", "output", "run_id")
    )
    return results_df.selectExpr("count(*) AS results")


def _discover_leads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add leads for new companies found in ingested search results."""
    version = scout.run_scout(
        spark,
        rules=_build_rules(args),
        summariser=_build_generator(args),
        **_select_args(
            args, "ledger", "results", "searches", "blocklist", "run_time", "run_id"
        ),
    )
    counters_df = version.read("scout_counters").drop("query_seq")
    return counters_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counters_df.columns)
    )


def _insert_leads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a table of lead requests."""
    options = _select_args(
        args,
        "ledger",
        "requests",
        "run_time",
        "threshold",
        "suffixes",
        "strict",
        "run_id",
    )
    version = insert.run_insert(spark, **options)
    return _count_reject_reasons(version, "insert_rejects").union(
        version.read("insert_duplicates").groupBy("verdict").count()
    )


def _enrich_leads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enrich pending leads with email addresses from their fetched pages."""
    version = enrich.run_enrich(
        spark, **_select_args(args, "ledger", "fetches", "http_fallback", "run_id")
    )
    return version.read("enrich_counters")


def _backfill_emails(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill email addresses for pending leads from search results on their domain."""
    version = enrich.run_backfill(
        spark,
        rules=_build_rules(args),
        **_select_args(args, "ledger", "results", "blocklist", "run_id"),
    )
    return version.read("backfill_counters")


def _correct_emails(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a table of email address corrections."""
    version = updates.run_email_update(
        spark, **_select_args(args, "ledger", "updates", "strict", "run_id")
    )
    return _count_reject_reasons(version, "email_rejects")


def _generate_drafts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Draft a message for every ready lead. Nothing is sent."""
    options = _select_args(args, "ledger", "profile", "output", "run_id")
    return draft.run_draft(
        spark, **_build_draft_options(spark, args), **options
    ).counters


def _import_drafts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a Markdown backup of drafts into a table, quarantining text that is not part of a complete block."""
    drafts_df = draft.run_markdown_import(
        spark, **_select_args(args, "backup", "ledger", "output", "run_id")
    )
    return drafts_df.selectExpr("count(*) AS drafts", "count(lead_id) AS with_lead")


def _repair_leads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Normalize domains to unique root domains, and reset ready leads without a valid email to pending."""
    version = repair.run_repair(
        spark, **_select_args(args, "ledger", "suffixes", "run_id")
    )
    duplicate_count_df = version.read("repair_duplicates").selectExpr(
        "'repeated_domain' AS set_aside", "count(*) AS rows"
    )
    return duplicate_count_df.union(
        version.read("repair_addresses").selectExpr("'invalid_address'", "count(*)")
    )


def _track_outcomes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Record a table of outreach outcomes."""
    return _count_reject_reasons(
        updates.run_track(spark, **_select_args(args, "ledger", "events", "run_id")),
        "track_rejects",
    )


def _record_outcome(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Record a single outreach outcome."""
    lead_df = updates.record_outcome(
        spark, **_select_args(args, "ledger", "lead_id", "status", "notes", "run_time")
    )
    return lead_df.select("id", "company_name", "status", "date_sent", "notes")


def _set_status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a table of status updates, allowing any of the seven statuses."""
    version = updates.run_status_update(
        spark, **_select_args(args, "ledger", "events", "strict", "run_id")
    )
    return _count_reject_reasons(version, "status_rejects")


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the ledger by replaying both change logs on top of a stored version."""
    updates.run_replay(
        spark,
        **_select_args(
            args, "ledger", "updates", "events", "before", "from_version", "run_id"
        ),
    )
    return _count_by_status(spark, args)


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full pipeline, or a single stage, on a directory of input tables."""
    options = _select_args(
        args, "ledger", "inputs", "profile", "output", "run_time", "cycle_id", "only"
    )
    return cycle.run_cycle(
        spark, rules=_build_rules(args), **_build_draft_options(spark, args), **options
    )


def _count_by_status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the leads in each status."""
    return reports.run_stats(spark, ledger=args.ledger)


def _list_leads(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """List leads oldest first, optionally filtered by status. Write them to a table or print them line by line."""
    listing_df = reports.run_listing(
        spark, ledger=args.ledger, output=args.output, status=args.status
    )
    lines_df = listing_df.orderBy("position").select("line")
    if args.output is not None:
        return lines_df
    for (line,) in lines_df.toLocalIterator():
        print(line)
    return None


def _export_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a ledger table, such as leads or track_rejects, to a plain Parquet directory."""
    ledger = Ledger(spark, args.ledger)
    version = (
        ledger.latest()
        if args.from_version is None
        else ledger.version(args.from_version)
    )
    if args.table not in version:
        raise ValueError(
            f"No table {args.table!r}; there are: {', '.join(version.tables) or 'none'}."
        )
    return export_new_table(version.read(args.table), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query from leadloom.queries on a directory of input tables."""
    try:
        query = pkgutil.resolve_name(f"leadloom.queries.{args.name}")
    except (ImportError, AttributeError) as error:
        raise ValueError(
            f"No query {args.name!r}; give a module and function, like ledger.cohort_funnel."
        ) from error
    return export_new_table(query(spark, args.inputs), args.output)


def _make_stream_command(
    start_stream: Callable[..., StreamingQuery], required: str, optional: str = ""
) -> tuple[Command, str, str]:
    """Build a streaming command and its options. Path option names must match the parameters of ``start_stream``."""

    def run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        stream_config = StreamConfig(args.checkpoint, args.interval, args.max_files)
        options = _select_args(
            args, *f"{required} {optional.removesuffix(_RULE_OPTIONS)}".split()
        )
        if optional.endswith(_RULE_OPTIONS):
            options["rules"] = _build_rules(args)
        query = start_stream(spark, schedule=stream_config, **options)
        query.awaitTermination()
        batch_durations = [
            (progress["batchId"], progress["batchDuration"] / 1000)
            for progress in query.recentProgress
        ]
        return create_local_relation(
            spark, batch_durations, "batch long, seconds double"
        )

    run_stream.__doc__ = start_stream.__doc__.splitlines()[0].replace("``", "")
    return run_stream, f"{required} checkpoint", f"{optional} interval max-files"


_OPTIONS: dict[str, dict] = {
    "ledger": dict(help="folder of the stored ledger"),
    "leads": dict(help="Parquet table of complete lead rows"),
    "results": dict(help="Parquet table of search results"),
    "landed": dict(help="folder of search results as JSON lines"),
    "backup": dict(help="Markdown file or folder of drafts"),
    "searches": dict(help="Parquet table of the searches made"),
    "blocklist": dict(
        help="Parquet table of directory domains; without it a built-in list applies"
    ),
    "requests": dict(help="Parquet table of lead requests"),
    "fetches": dict(help="Parquet log of HTTP responses"),
    "updates": dict(help="Parquet table of address corrections"),
    "events": dict(help="Parquet table of status events"),
    "inputs": dict(help="folder holding each input table as NAME.parquet"),
    "profile": dict(help="folder of the sender's profile"),
    "output": dict(help="folder to write to"),
    "name": dict(help="module and function, like ledger.cohort_funnel"),
    "table": dict(default=LEADS_TABLE, help="default: %(default)s"),
    "status": dict(choices=V.STATUSES),
    "lead-id": dict(type=int, help="as the listing shows it"),
    "notes": dict(help="replaces the lead's notes"),
    "only": dict(choices=cycle.STAGES, help="run just this stage"),
    "run-id": dict(help="names the run, so that starting it again repeats nothing"),
    "cycle-id": dict(help="names the cycle, so that starting it again resumes it"),
    "run-time": dict(
        type=datetime.fromisoformat, help="UTC time to stamp; default: now"
    ),
    "before": dict(
        type=datetime.fromisoformat, help="replay only changes before this UTC time"
    ),
    "from-version": dict(
        type=int, help="use this version of the ledger, not the latest"
    ),
    "max-results": dict(
        type=int,
        default=MAX_RESULTS,
        help="results that count per search; default: %(default)s",
    ),
    "threshold": dict(
        type=int,
        default=DUPLICATE_THRESHOLD,
        help="name score of a duplicate; default: %(default)s",
    ),
    "suffixes": dict(
        nargs="+",
        default=COMPOUND_SUFFIXES,
        help="endings like co.uk that take a third label",
    ),
    "name-blockers": dict(
        action=argparse.BooleanOptionalAction,
        default=True,
        help="record the lead that blocked each duplicate",
    ),
    "strict": dict(
        action="store_true", help="fail on an invalid row rather than set it aside"
    ),
    "http-fallback": dict(
        action="store_true", help="use plain HTTP pages where a certificate failed"
    ),
    "model-url": dict(help="chat-completions endpoint of a language model"),
    "model-name": dict(help="the model to ask for at that endpoint"),
    "model-tasks": dict(
        type=int, help="most calls to the model at a time; default: one per core"
    ),
    "model-pause": dict(
        type=float,
        default=draft.PAUSE_SECONDS,
        help="seconds after each call; default: %(default)s",
    ),
    "allowed-loss": dict(
        type=int, help="most answers that a stop may cost; default: a few per core"
    ),
    "completions": dict(help="Parquet table of answers that a model has already given"),
    "checkpoint": dict(help="folder in which the stream keeps its progress"),
    "interval": dict(
        help="keep running at this pace, like '1 minute'; default: stop once caught up"
    ),
    "max-files": dict(type=int, help="most files to take per batch"),
}

_MODEL_OPTIONS = "model-url model-name model-tasks model-pause"
_RULE_OPTIONS = "max-results threshold suffixes name-blockers"

# Maps each subcommand to its (handler, required options, optional options).
_COMMANDS: dict[str, tuple[Command, str, str]] = {
    "load": (_load_leads, "ledger leads", "run-id"),
    "load-results": (_load_search_results, "landed output", "run-id"),
    "scout": (
        _discover_leads,
        "ledger results",
        f"searches blocklist {_RULE_OPTIONS} run-time run-id {_MODEL_OPTIONS}",
    ),
    "insert": (
        _insert_leads,
        "ledger requests",
        "threshold suffixes strict run-time run-id",
    ),
    "enrich": (_enrich_leads, "ledger fetches", "http-fallback run-id"),
    "backfill": (
        _backfill_emails,
        "ledger results",
        "blocklist max-results suffixes run-id",
    ),
    "correct": (_correct_emails, "ledger updates", "strict run-id"),
    "draft": (
        _generate_drafts,
        "ledger profile output",
        f"completions allowed-loss run-id {_MODEL_OPTIONS}",
    ),
    "import-drafts": (_import_drafts, "backup ledger output", "run-id"),
    "repair": (_repair_leads, "ledger", "suffixes run-id"),
    "track": (_track_outcomes, "ledger events", "run-id"),
    "mark": (_record_outcome, "ledger lead-id status", "notes run-time"),
    "set-status": (_set_status, "ledger events", "strict run-id"),
    "replay": (_replay, "ledger updates events", "before from-version run-id"),
    "cycle": (
        _run_pipeline,
        "ledger inputs profile output cycle-id",
        f"only {_RULE_OPTIONS} run-time completions allowed-loss {_MODEL_OPTIONS}",
    ),
    "stats": (_count_by_status, "ledger", ""),
    "leads": (_list_leads, "ledger", "status output"),
    "export": (_export_table, "ledger output", "table from-version"),
    "query": (_run_query, "name inputs output", ""),
    "stream-scout": _make_stream_command(
        start_scout, "ledger results", f"blocklist {_RULE_OPTIONS}"
    ),
    "stream-enrich": _make_stream_command(start_enrich, "ledger fetches output"),
    "stream-draft": _make_stream_command(
        start_draft_outbox, "ledger completions profile output"
    ),
    "stream-track": _make_stream_command(start_track, "ledger events"),
    "stream-funnel": _make_stream_command(start_funnel, "ledger updates events output"),
    "stream-timeouts": _make_stream_command(start_reply_timeouts, "events output"),
    "stream-health": _make_stream_command(start_fetch_health, "fetches output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="leadloom", description="Spark jobs over a ledger of company leads."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, required, optional) in _COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        subparser.set_defaults(
            command=command, run_time=datetime.now(timezone.utc).replace(microsecond=0)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and preview its result. Return exit status 0 on success or 1 on a handled error."""
    args = build_parser().parse_args(argv)
    try:
        result_df = args.command(
            SparkSession.getActiveSession() or build_session(), args
        )
        if result_df is not None:
            result_df.show(PREVIEW_ROWS, truncate=False)
    except (
        AnalysisException,
        ConcurrentUpdateError,
        FileNotFoundError,
        FileExistsError,
        ValueError,
    ) as error:
        print(f"leadloom: {error}", file=sys.stderr)
        return 1
    return 0


def _select_args(args: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(args, name) for name in names}


def _build_rules(args: argparse.Namespace) -> scout.ScoutRules:
    return scout.ScoutRules(
        **_select_args(
            args,
            *(field.name for field in fields(scout.ScoutRules) if field.name in args),
        )
    )


def _count_reject_reasons(version: Version, table: str) -> DataFrame:
    return (
        version.read(table).groupBy("reason").count().toDF("set_aside_because", "rows")
    )


def _build_generator(args: argparse.Namespace) -> Generator | None:
    if (args.model_url is None) != (args.model_name is None):
        raise ValueError("--model-url and --model-name go together.")
    if args.model_url is None:
        return None
    return make_row_wise_model(
        create_chat_writer(args.model_url, args.model_name),
        args.model_tasks,
        args.model_pause,
    )


def _build_draft_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    model = _build_generator(args)
    if (model is None) == (args.completions is None):
        raise ValueError("Give either --model-url and --model-name, or --completions.")
    generator = model or recorded_answers(
        read_parquet(spark, args.completions, schemas.COMPLETIONS)
    )
    return dict(generator=generator, allowed_loss=args.allowed_loss)

"""Tests for streaming jobs, covering restarts between batches and late or duplicate rows."""

import pytest

from leadloom import schemas
from leadloom import vocabulary as V
from leadloom.sources.exports import export_table_if_absent
from leadloom.sources.ledger import Ledger
from leadloom.sources.store import TableStore
from leadloom.streaming import crawl, outcomes
from leadloom.streaming.feeds import StreamConfig
from tests.helpers import (
    make_correction,
    day,
    make_event,
    make_fetch,
    append_parquet_file,
    make_lead,
    result,
    create_ledger,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a stream's sources and processes all available input."""
    source_schemas = dict(
        results=schemas.SEARCH_RESULTS,
        fetches=schemas.FETCHES,
        completions=schemas.COMPLETIONS,
        updates=schemas.EMAIL_UPDATES,
        events=schemas.STATUS_EVENTS,
    )

    def run_stream(start_query, **kwargs):
        source_paths = {
            name: append_parquet_file(tmp_path / name, source_schemas[name], rows)
            for name, rows in kwargs.items()
            if name in source_schemas
        }
        start_query(
            spark,
            schedule=StreamConfig(tmp_path / "checkpoint", partitions=2),
            **kwargs | source_paths,
        ).awaitTermination()
        return TableStore(spark, kwargs.get("output") or kwargs["ledger"]).latest()

    return run_stream


def test_enrich_inserts_updates_and_deletes_addresses(spark, deliver, tmp_path):
    job_kwargs = dict(
        ledger=create_ledger(
            spark, tmp_path, [make_lead(1), make_lead(2), make_lead(3)]
        ),
        output=tmp_path / "out",
    )
    first_batch = [
        make_fetch(10 + n, f"https://site{n}.example/team", f"team@site{n}.example")
        for n in (1, 2, 3, 4)
    ]
    second_batch = [
        make_fetch(1, "https://site1.example/team", "older@site1.example"),
        make_fetch(2, "https://site2.example/", "home@site2.example"),
        make_fetch(3, "https://site3.example/robots.txt", "User-agent: *\nDisallow: /"),
    ]
    assert (
        deliver(crawl.start_enrich, fetches=first_batch, **job_kwargs)
        .read(crawl.ADDRESSES_TABLE)
        .count()
        == 3
    )
    addresses_df = deliver(crawl.start_enrich, fetches=second_batch, **job_kwargs).read(
        crawl.ADDRESSES_TABLE
    )
    assert collect_sorted_tuples(addresses_df) == [
        (1, 6, "team@site1.example"),
        (2, 1, "home@site2.example"),
    ]


def test_fetch_health_counts_each_response_once(deliver, tmp_path):
    first_batch = [make_fetch(9, "u", "é"), make_fetch(1, "u", None, None, error="dns")]
    late_fetch = make_fetch(2, "u", "abc", None, fetched_at=day(1, minutes=59))
    for batch in (first_batch, [*first_batch, late_fetch]):
        version = deliver(
            crawl.start_fetch_health, fetches=batch, output=tmp_path / "out"
        )
    assert collect_sorted_tuples(version.read(crawl.HOURLY_HEALTH_TABLE)) == [
        (day(1), "other", 2, 3),
        (day(9), "ok", 1, 2),
    ]


def test_running_stream_processes_new_files(spark, tmp_path):
    source_dir = append_parquet_file(
        tmp_path / "fetches", schemas.FETCHES, [make_fetch(1, "u", "a")]
    )
    config = StreamConfig(
        tmp_path / "checkpoint", "100 milliseconds", max_files_per_batch=1, partitions=1
    )
    query = crawl.start_fetch_health(
        spark, fetches=source_dir, output=tmp_path / "out", schedule=config
    )
    try:
        export_table_if_absent(
            table(spark, schemas.FETCHES, [make_fetch(2, "u", "bc")]),
            f"{source_dir}/later",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    version = TableStore(spark, tmp_path / "out").latest()
    assert version.number == 2
    assert collect_sorted_tuples(version.read(crawl.HOURLY_HEALTH_TABLE)) == [
        (day(1), "ok", 1, 1),
        (day(2), "ok", 1, 2),
    ]


def test_late_event_fills_only_unset_fields(spark, deliver, tmp_path):
    ledger_path = create_ledger(spark, tmp_path, [make_lead(1), make_lead(2)])
    first_batch = [
        make_event(1, 1, V.REPLIED, day(5)),
        make_event(2, 9, V.SENT, day(5)),
    ]
    for batch in (
        first_batch,
        [*first_batch, make_event(3, 1, V.SENT, day(1), "sent by hand")],
    ):
        version = deliver(outcomes.start_track, ledger=ledger_path, events=batch)
    expected = [(1, V.REPLIED, day(1), "sent by hand"), (2, V.PENDING, None, None)]
    assert (
        collect_sorted_tuples(
            version.read("leads"), "id", "status", "date_sent", "notes"
        )
        == expected
    )
    assert collect_sorted_tuples(
        version.read(outcomes.TRACK_REJECTS_TABLE), "seq", "reason"
    ) == [(2, "unknown_lead")]


def test_two_streams_can_write_to_same_ledger(spark, tmp_path):
    ledger_path = create_ledger(spark, tmp_path, [make_lead(1), make_lead(2)])
    for n in (1, 2):
        events_dir = append_parquet_file(
            tmp_path / f"events{n}",
            schemas.STATUS_EVENTS,
            [make_event(n, n, V.SENT, day(n))],
        )
        config = StreamConfig(tmp_path / f"checkpoint{n}", partitions=1)
        outcomes.start_track(
            spark, ledger=ledger_path, events=events_dir, schedule=config
        ).awaitTermination()
    assert collect_sorted_tuples(Ledger(spark, ledger_path).leads(), "date_sent") == [
        (day(1),),
        (day(2),),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_streaming_funnel_updates_counts_on_status_change(spark, deliver, tmp_path):
    job_kwargs = dict(
        ledger=create_ledger(
            spark, tmp_path, [make_lead(1), make_lead(2), make_lead(3)]
        ),
        output=tmp_path / "out",
    )

    def run_and_collect_counts(**source_rows):
        funnel_df = deliver(outcomes.start_funnel, **source_rows, **job_kwargs).read(
            outcomes.FUNNEL_TABLE
        )
        return [count for _, _, count in collect_sorted_tuples(funnel_df)]

    sent_events = [make_event(n, n, V.SENT, day(5)) for n in (1, 2, 9)]
    assert run_and_collect_counts(updates=[], events=sent_events) == [
        1,
        0,
        0,
        2,
        0,
        0,
        0,
        3,
    ]
    corrections = [
        make_correction(1, 1, "a@b.example", day(5)),
        make_correction(4, 2, "a@b.example", day(5)),
    ]
    assert run_and_collect_counts(updates=corrections, events=sent_events) == [
        1,
        1,
        0,
        1,
        0,
        0,
        0,
        3,
    ]


def test_late_arriving_reply_corrects_timeout(deliver, tmp_path):
    def run_and_collect_verdicts(*events):
        version = deliver(
            outcomes.start_reply_timeouts, events=list(events), output=tmp_path / "out"
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                version.read(outcomes.VERDICTS_TABLE), "seq", "replied_at", "verdict"
            )
        ]

    sent_events = [
        make_event(1, 1, V.SENT, day(0)),
        make_event(2, 1, V.SENT, day(14)),
        make_event(3, 2, V.SENT, day(0)),
    ]
    waiting = (None, "waiting")
    timed_out = (None, "timed_out")
    answered = (day(14), "answered")
    assert run_and_collect_verdicts(*sent_events) == [waiting] * 3
    assert run_and_collect_verdicts(
        make_event(4, 2, V.REPLIED, day(14, seconds=1))
    ) == [timed_out, waiting, timed_out]
    assert run_and_collect_verdicts(
        make_event(5, 1, V.INTERVIEW, day(14)), sent_events[2]
    ) == [answered, answered, timed_out]

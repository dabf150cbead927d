"""End-to-end pipeline and CLI tests on small fixtures and the sample tables."""

import pytest

from leadloom import cli, schemas
from leadloom import vocabulary as V
from leadloom.operators.generation import recorded_answers
from leadloom.sources.tables import read_table, table_path
from tests.helpers import (
    make_completion,
    make_correction,
    day,
    make_event,
    make_fetch,
    append_parquet_file,
    make_lead,
    make_request,
    result,
)

TABLES = {
    "leads": [make_lead(1), make_lead(2, status="Lost")],
    "searches": [dict(query_seq=1, city="Port Vale", searched_at=day(0))],
    "search_results": [
        result(1, 1, "//a.example", "Acme Labs"),
        result(1, 2, "//list.example", "Listed"),
    ],
    "directory_domains": [dict(domain="list.example", kind="directory")],
    "fetches": [make_fetch(1, "https://a.example/about", "hr@a.example")],
    "lead_requests": [
        make_request(1, "Acme", "b.example"),
        make_request(2, "Gamma", "c.example"),
    ],
    "email_updates": [make_correction(1, 2, "jobs@c.example", day(1))],
    "completions": [make_completion(1, 1, "A message made up for the test")],
    "status_events": [make_event(2, 1, V.SENT, day(2))],
}


@pytest.fixture
def inputs(tmp_path):
    for table_name, rows in TABLES.items():
        append_parquet_file(
            table_path(tmp_path / "inputs", table_name),
            schemas.SCHEMAS_BY_TABLE[table_name],
            rows,
        )
    return str(tmp_path / "inputs")


def test_cli_exit_codes_and_output(spark, tmp_path, inputs, capsys):
    def run_cli(command, **options):
        exit_code = cli.main(
            [
                *command.split(),
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        return exit_code, "".join(capsys.readouterr())

    ledger_path = tmp_path / "ledger"
    events_path = table_path(inputs, "status_events")
    steps = [
        ("load", dict(leads=table_path(inputs, "leads")), 0, "bad_status"),
        ("load", dict(leads=table_path(inputs, "leads")), 1, "repeated"),
        ("track", dict(events=tmp_path / "missing"), 1, "does not exist"),
        ("track", dict(events=events_path), 0, "set_aside_because"),
        (
            "leads",
            dict(status="Sent", output=tmp_path / "sent"),
            0,
            "[1] Firm1 (site1.example) - Sent - no email",
        ),
        ("export", dict(output=tmp_path / "sent"), 1, "already exists"),
        (
            "export",
            dict(table="track_receipts", output=tmp_path / "receipts"),
            0,
            "Firm1",
        ),
        (
            "draft",
            dict(profile=tmp_path, output=tmp_path / "drafts"),
            1,
            "--completions",
        ),
        (
            "stream-track",
            dict(events=events_path, checkpoint=tmp_path / "progress"),
            0,
            "seconds",
        ),
        ("mark --lead-id 1", dict(status="Drafted"), 1, "not an outcome"),
        ("mark --lead-id 7", dict(status="Replied"), 1, "no lead with id 7"),
        (
            "mark --lead-id 1",
            dict(status="Replied", notes="call"),
            0,
            "|Replied|2025-07-09 00:00:00|call",
        ),
        ("stats", {}, 0, "Total"),
        ("leads", {}, 0, "[1] Firm1 (site1.example) - Replied - no email\n"),
        (
            "backfill",
            dict(results=table_path(inputs, "search_results"), suffixes="co.example"),
            0,
            "attempted",
        ),
    ]
    for command, options, expected_exit_code, expected_text in steps:
        exit_code, output = run_cli(command, ledger=ledger_path, **options)
        assert exit_code == expected_exit_code and expected_text in output, (
            command,
            output,
        )
    assert (
        run_cli(
            "query",
            name="ledger.cohort_funnel",
            inputs=inputs,
            output=tmp_path / "cohorts",
        )[0]
        == 0
    )
    assert (
        run_cli(
            "query", name="ledger.nothing", inputs=inputs, output=tmp_path / "nothing"
        )[0]
        == 1
    )

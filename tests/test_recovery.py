"""Test repairing a manually edited ledger and restoring drafts from backup."""

import random
from datetime import datetime

import pytest

from leadloom import vocabulary as V
from leadloom.cli import main
from leadloom.plans.repair import run_repair
from leadloom.sources.files import Location
from leadloom.sources.ledger import LEADS_TABLE, Ledger
from tests.helpers import (
    assert_rows_equal,
    make_lead,
    settings,
    create_ledger,
    collect_sorted_tuples,
)

# This local time does not exist in the test time zone because it falls in the DST gap.
DRAFTED_AT = datetime(2025, 3, 9, 2, 30)


def block(addressee, recipient, body):
    header = f"## {addressee}\n**To:** {recipient or 'unknown'}\n**Drafted:** {DRAFTED_AT:%Y-%m-%d %H:%M}"
    return f"{header}\n\n{body}\n\n---\n\n"


def test_repair_atomically_cleans_and_deduplicates_leads(
    spark, tmp_path, monkeypatch, as_if_large
):
    def make_email_lead(lead_id, email, status=V.READY, source="manual"):
        return make_lead(
            lead_id, status=status, contact_email=email, email_source=source
        )

    domains = {
        1: "WWW.Acme.co.uk/x",
        2: "shop.acme.co.uk",
        3: "acme.co.uk",
        4: " ",
        5: "",
        6: "a.www.example",
    }
    leads = [
        make_lead(lead_id, domain=domain, status=V.STATUSES[lead_id % 3 * 3])
        for lead_id, domain in domains.items()
    ]
    unchanged = [
        make_email_lead(7, "hr@a.example\n"),
        make_email_lead(8, "broken", V.DRAFTED),
    ]
    leads += [
        *unchanged,
        make_email_lead(9, " hr@a.example"),
        make_email_lead(10, ""),
        make_email_lead(11, None),
        make_email_lead(12, "x") | {"domain": "/"},
    ]
    ledger_path = create_ledger(spark, tmp_path, leads)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as publish_patch, pytest.raises(InterruptedError):
        publish_patch.setattr(Location, "write_bytes", raise_interrupted)
        run_repair(spark, ledger=ledger_path)
    assert_rows_equal(Ledger(spark, ledger_path).leads(), leads)

    assert main(["repair", "--ledger", ledger_path]) == 0
    version = Ledger(spark, ledger_path).latest()
    normalised = [
        leads[lead_id - 1] | {"domain": domain}
        for lead_id, domain in [(1, "acme.co.uk"), (4, ""), (6, "www.example")]
    ]
    demoted = [
        make_email_lead(9, None, V.PENDING, None),
        make_email_lead(10, "", V.PENDING),
        make_email_lead(11, None, V.PENDING),
    ]
    assert_rows_equal(version.read(LEADS_TABLE), normalised + unchanged + demoted)
    duplicates = collect_sorted_tuples(
        version.read("repair_duplicates"), "id", "domain", "kept_id"
    )
    assert duplicates == [
        (2, "shop.acme.co.uk", 1),
        (3, "acme.co.uk", 1),
        (5, "", 4),
        (12, "/", 4),
    ]
    assert collect_sorted_tuples(
        version.read("repair_addresses"), "lead_id", "contact_email"
    ) == [(9, " hr@a.example")]

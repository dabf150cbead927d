"""Tests for ledger storage: constraints, atomic commits and restarts."""

import pyarrow.parquet as pq
import pytest

from leadloom import schemas
from leadloom.operators.validation import InvalidRows
from leadloom.plans.reports import run_listing, run_stats
from leadloom.sources import store
from leadloom.sources.exports import export_table_if_absent
from leadloom.sources.ledger import LEADS_TABLE, Ledger
from tests.helpers import (
    assert_rows_equal,
    day,
    make_lead,
    create_ledger,
    table,
    collect_sorted_tuples,
)


def test_missing_ledger_reads_as_empty(spark, tmp_path):
    assert Ledger(spark, tmp_path / "none").leads().schema == schemas.LEADS
    assert collect_sorted_tuples(
        run_stats(spark, ledger=tmp_path / "none"), "position", "lead_count"
    ) == [(n, 0) for n in range(1, 9)]
    assert not (tmp_path / "none").exists()


def test_load_preserves_valid_rows_and_rejects_unknown_status_or_source(
    spark, tmp_path
):
    valid_leads = [
        make_lead(
            1,
            " Ünï\r\n",
            contact_email="",
            notes="",
            date_sent=day(-120, hours=2, minutes=30),
        ),
        make_lead(2, ""),
    ]
    ledger = Ledger(spark, tmp_path)
    assert ledger.create().read(LEADS_TABLE).count() == 0
    version = ledger.load(
        table(
            spark,
            schemas.LEADS,
            [*valid_leads, make_lead(3, status="sent"), make_lead(4, email_source="")],
        )
    )
    assert ledger.create().number == version.number
    assert_rows_equal(ledger.leads(), valid_leads)
    assert collect_sorted_tuples(version.read("load_rejects"), "id", "reason") == [
        (3, "bad_status"),
        (4, "bad_source"),
    ]


@pytest.mark.parametrize(
    "row, fault",
    [
        (make_lead(1, domain="new.example"), "repeated id"),
        (make_lead(2, domain="site1.example"), "repeated domain"),
        (make_lead(2, status=None), "null status"),
    ],
)
def test_load_raises_on_constraint_violation(spark, tmp_path, row, fault):
    ledger = Ledger(spark, create_ledger(spark, tmp_path, [make_lead(1)]))
    with pytest.raises(InvalidRows, match=fault):
        ledger.load(table(spark, schemas.LEADS, [row]))
    assert ledger.latest().number == 1


def test_interrupted_write_leaves_ledger_unchanged(spark, tmp_path):
    ledger = Ledger(spark, create_ledger(spark, tmp_path, [make_lead(1)]))

    def fail_before_commit(version):
        version.replace(LEADS_TABLE, table(spark, schemas.LEADS, [make_lead(2)]))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        ledger.update(fail_before_commit)
    assert_rows_equal(ledger.leads(), [make_lead(1)])


def test_only_one_concurrent_update_commits(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    with pytest.raises(store.ConcurrentUpdateError):
        table_store.update(lambda _: table_store.update(lambda _: None, "fast"), "slow")
    assert list(table_store.latest().runs) == ["fast"]


def test_conflicting_update_succeeds_on_retry(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    table_store.update(
        lambda _: table_store.update(lambda _: None, "fast"), "slow", retries=1
    )
    assert table_store.latest().runs == {"fast": [0, 1], "slow": [0, 2]}


def test_update_is_idempotent_per_run_and_step(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    calls = []
    steps = [("a", 0), ("b", 0), ("a", 0), ("a", 1), ("a", 1), ("c", 0), ("c", 1)]
    assert [table_store.update(calls.append, *step).number for step in steps] == [
        1,
        2,
        1,
        3,
        3,
        4,
        5,
    ]
    assert len(calls) == table_store.latest().number == 5


def test_upsert_applies_changes_and_compacts_patches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    table_store = store.TableStore(spark, tmp_path)

    def upsert_range(start, stop, value):
        updates_df = spark.range(start, stop, numPartitions=1).selectExpr(
            "id", f"{value} AS value"
        )
        return table_store.update(
            lambda version: version.upsert(
                "t", updates_df, ["id"], remove_if="value = 0"
            )
        )

    v1 = upsert_range(0, 3, 1)
    v2 = upsert_range(1, 3, 0)
    v3 = upsert_range(2, 4, 3)
    assert collect_sorted_tuples(v1.read("t")) == [(0, 1), (1, 1), (2, 1)]
    assert collect_sorted_tuples(v2.read("t")) == [(0, 1)]
    assert collect_sorted_tuples(v3.read("t")) == [(0, 1), (2, 3), (3, 3)]
    assert not v3.tables["t"].patches


def test_load_deduplicates_by_domain_keeping_lowest_valid_id(spark, tmp_path):
    leads = [
        make_lead(
            lead_id, domain="same.example", status="Lost" if lead_id == 1 else "Sent"
        )
        for lead_id in (4, 1, 2, 3)
    ]
    version = Ledger(spark, tmp_path).load(
        table(spark, schemas.LEADS, [*leads, make_lead(5, domain="SAME.example")])
    )
    assert collect_sorted_tuples(version.read(LEADS_TABLE), "id") == [(2,), (5,)]
    expected_rejects = [
        (1, "bad_status"),
        (3, "repeated_domain"),
        (4, "repeated_domain"),
    ]
    assert (
        collect_sorted_tuples(version.read("load_rejects"), "id", "reason")
        == expected_rejects
    )


def test_existing_export_is_not_overwritten(spark, tmp_path):
    export_table_if_absent(spark.range(1), tmp_path / "out")
    assert collect_sorted_tuples(
        export_table_if_absent(spark.range(5), tmp_path / "out")
    ) == [(0,)]


def test_listing_is_written_in_order(spark, tmp_path, as_if_large):
    leads = [
        make_lead(n, date_added=day(-n // 3), status="Sent" if n % 2 else "Drafted")
        for n in range(60)
    ]
    ledger_path = create_ledger(spark, tmp_path, leads)
    run_listing(spark, ledger=ledger_path, output=tmp_path / "out", status="Sent")
    written_rows = [
        row
        for file in sorted((tmp_path / "out").glob("part-*"))
        for row in pq.read_table(file).to_pylist()
    ]
    expected_rows = sorted(leads[1::2], key=lambda row: (row["date_added"], row["id"]))
    assert [(row["position"], row["id"]) for row in written_rows] == [
        (n, row["id"]) for n, row in enumerate(expected_rows, 1)
    ]
    with pytest.raises(ValueError, match="Unknown status"):
        run_listing(spark, ledger=ledger_path, output=tmp_path / "other", status="sent")

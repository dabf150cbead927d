"""Ledger storage: the ``leads`` table, committed atomically with each job's counters and rejected rows."""

from pyspark.sql import DataFrame

from leadloom import schemas
from leadloom.operators.validation import (
    filter_accepted,
    check_ledger_keys,
    validate_ledger_rows,
    filter_rejected,
)
from leadloom.sources.store import PendingVersion, TableStore, Version

LEADS_TABLE = "leads"


class Ledger(TableStore):
    """A table store in which ``leads`` always exists. An uninitialized ledger reads as empty."""

    def leads(self) -> DataFrame:
        """Return the latest version of the ``leads`` table."""
        return self.latest().read(LEADS_TABLE, if_missing=schemas.LEADS)

    def create(self, snapshot: str | None = None) -> Version:
        """Create the ledger if it does not exist, either empty or from a trusted Parquet ``snapshot``.

        The snapshot is read in place and never modified. Use ``load`` for rows that need validation.
        """
        current = self.latest()
        if LEADS_TABLE in current:
            return current
        return self.update(
            lambda version: version.adopt(
                LEADS_TABLE, schemas.LEADS, [snapshot] if snapshot else []
            )
        )

    def load(self, leads_df: DataFrame, run_id: str | None = None) -> Version:
        """Validate complete lead rows against the ledger's constraints and append the valid ones.

        Rows with a disallowed value, or with the same domain as a lower id in the load, are written to
        ``load_rejects``. A null required field, or any remaining duplicate id or domain, fails the entire load.
        """

        def append_leads(version: PendingVersion) -> None:
            validated_df = validate_ledger_rows(leads_df.to(schemas.LEADS))
            check_ledger_keys(
                validated_df.unionByName(
                    version.read(LEADS_TABLE), allowMissingColumns=True
                )
            )
            version.append(LEADS_TABLE, filter_accepted(validated_df))
            version.replace("load_rejects", filter_rejected(validated_df))

        return self.update(append_leads, run_id)

    def _begin(self, base: Version) -> PendingVersion:
        version = super()._begin(base)
        if LEADS_TABLE not in version:
            version.adopt(LEADS_TABLE, schemas.LEADS)
        return version

"""Settings and trial workspaces that queries use to run jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.domains import COMPOUND_SUFFIXES
from leadloom.plans.scout import ScoutRules
from leadloom.runtime import new_workspace
from leadloom.sources.exports import export_table_if_absent
from leadloom.sources.ledger import Ledger
from leadloom.sources.profile import current_profile, save_profile
from leadloom.sources.tables import read_table, table_path

# Default as-of timestamp for queries.
RUN_TIME = datetime(2025, 10, 1)
# Trial data uses reserved top-level domains, which need their own compound suffixes.
SUFFIXES = (*COMPOUND_SUFFIXES, "co.example", "com.test")
RULES = ScoutRules(suffixes=SUFFIXES)


def create_trial_ledger(spark: SparkSession, data_dir: str) -> str:
    """Create a ledger with the ``leads`` table as its initial snapshot, without copying it, and return the ledger path."""
    ledger_path = new_workspace(spark, "ledger")
    Ledger(spark, ledger_path).create(snapshot=table_path(data_dir, "leads"))
    return ledger_path


def create_trial_profile(spark: SparkSession, data_dir: str) -> str:
    """Save the current ``sender_profile`` revision to a new profile directory and return its path."""
    profile_dir = new_workspace(spark, "profile")
    save_profile(
        spark,
        current_profile(read_table(spark, data_dir, "sender_profile")),
        profile_dir,
    )
    return profile_dir


def write_and_reload(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table and return the stored copy."""
    return export_table_if_absent(df, new_workspace(df.sparkSession, name))

"""Email address extraction, validation and ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.sql import literals
from leadloom.functions.text import find_all

# Email pattern shared by extraction and validation.
_LOCAL_CHARACTER = "[a-zA-Z0-9._%+-]"
EMAIL_PATTERN = _LOCAL_CHARACTER + r"+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Anchor each match to the start of a run of local-part characters or the end of the previous match. This
# keeps the search linear on long unbroken text such as inlined images.
EMAIL_SEARCH_PATTERN = rf"(?:\G|(?<!{_LOCAL_CHARACTER})){EMAIL_PATTERN}"
EMAIL_FULL_MATCH_PATTERN = rf"\A{EMAIL_PATTERN}\n?\z"

# Mailbox names, grouped by how likely a job application sent there is to be read.
ROLE_MAILBOXES = ("hr", "careers", "jobs", "recruiting", "talent")
GENERIC_MAILBOXES = ("info", "contact", "hello", "team")
LAST_RESORT_MAILBOXES = (
    "noreply",
    "no-reply",
    "support",
    "billing",
    "admin",
    "webmaster",
)
TIER_NAMES = ("role", "generic", "other", "last_resort")


def is_valid_email(text: Column) -> Column:
    """Return whether ``text`` is exactly one email address, allowing a trailing newline. False for null."""
    return F.coalesce(text.rlike(EMAIL_FULL_MATCH_PATTERN), F.lit(False))


def extract_first_email(text: Column) -> Column:
    """Return the first email address in ``text`` with its case preserved, or null if there is none."""
    return F.when(text.contains("@"), F.get(find_all(text, EMAIL_SEARCH_PATTERN), 0))


def email_tier_sql(email_sql: str) -> str:
    """Build SQL that ranks a lowercase email by its exact mailbox name, from 0 (best) to 3; see ``TIER_NAMES``."""
    mailbox = f"substring_index({email_sql}, '@', 1)"
    return f"""CASE WHEN {mailbox} IN ({literals(ROLE_MAILBOXES)}) THEN 0
        WHEN {mailbox} IN ({literals(GENERIC_MAILBOXES)}) THEN 1
        WHEN {mailbox} IN ({literals(LAST_RESORT_MAILBOXES)}) THEN 3 ELSE 2 END"""


def best_email_sql(emails_sql: str) -> str:
    """Build SQL that selects the top-ranked ``(tier, email)`` from an array, breaking ties in code point order."""
    return f"array_min(transform({emails_sql}, address -> struct({email_tier_sql('address')} AS tier, address AS email)))"

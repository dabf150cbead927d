"""Allowed values for the ledger's categorical columns."""

PENDING = "Pending Email"
READY = "Ready for Draft"
DRAFTED = "Drafted"
SENT = "Sent"
REPLIED = "Replied"
NO_RESPONSE = "No Response"
INTERVIEW = "Interview"

# All statuses in report order. Any status transition is allowed.
STATUSES = (PENDING, READY, DRAFTED, SENT, REPLIED, NO_RESPONSE, INTERVIEW)
# Statuses reported manually after a message is sent; the jobs set the other three.
OUTCOME_STATUSES = (SENT, REPLIED, NO_RESPONSE, INTERVIEW)
# Outcomes in which the company replied.
REPLY_STATUSES = (REPLIED, INTERVIEW)
TOTAL = "Total"

# New leads are accepted for one category only; older rows may still use the other.
OPEN_CATEGORY = "AI Engineer"
CATEGORIES = (OPEN_CATEGORY, "Python Developer")

AUTOMATIC = "Automatic"
PROCESSING_MODES = (AUTOMATIC, "Manual")

SOURCE_SNIPPET = "ddg_snippet"
SOURCE_CRAWLER = "crawler"
SOURCE_MANUAL = "manual"
EMAIL_SOURCES = (SOURCE_SNIPPET, SOURCE_CRAWLER, SOURCE_MANUAL)

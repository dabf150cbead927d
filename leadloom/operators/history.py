"""Reconstruct lead status history, which the ledger does not retain."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import vocabulary as V
from leadloom.functions.sql import literals
from leadloom.functions.text import concat_parts
from leadloom.functions.times import days, utc_literal, seconds_between, week_start
from leadloom.operators.changes import CHANGE_ORDER, of_known_leads, outcome_changes
from leadloom.operators.ordering import sliced_window
from leadloom.runtime import materialize

FOLLOW_UP_DAYS = 14

# Status transitions in the intended workflow. They are not enforced, so others occur too.
EXPECTED_TRANSITIONS = (
    (V.PENDING, V.READY),
    (V.READY, V.DRAFTED),
    (V.DRAFTED, V.SENT),
    (V.SENT, V.REPLIED),
    (V.SENT, V.NO_RESPONSE),
    (V.SENT, V.INTERVIEW),
    (V.REPLIED, V.INTERVIEW),
)

_FUNNEL_LABELS = f"array({literals([*V.STATUSES, V.TOTAL])})"


def build_status_history(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per lead and status period.

    The first period has the ledger's status and a null ``valid_from``, since its start is unknown.
    """
    period_starts = _get_period_starts(leads, changes).drop("status_before")
    periods = sliced_window(
        period_starts,
        "lead_id",
        CHANGE_ORDER,
        totals={"period_no": "1"},
        following={"valid_to": "ts"},
    )
    return periods.select(
        "lead_id", "period_no", "status", F.col("ts").alias("valid_from"), "valid_to"
    )


def summarize_status_transitions(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute counts and mean duration for each status transition, and flag the expected transitions."""
    period_starts = _get_period_starts(leads, changes).filter(
        "status_before IS NOT NULL"
    )
    transitions = sliced_window(
        period_starts, "lead_id", CHANGE_ORDER, previous={"since": "ts"}
    )
    expected_pairs = ", ".join(
        f"('{from_status}', '{to_status}')"
        for from_status, to_status in EXPECTED_TRANSITIONS
    )
    return (
        transitions.groupBy(
            F.col("status_before").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("lead_id").alias("lead_count"),
            F.avg(seconds_between(F.col("since"), F.col("ts")).cast("double")).alias(
                "mean_seconds"
            ),
        )
        .withColumn(
            "on_flow", F.expr(f"(from_status, to_status) IN ({expected_pairs})")
        )
    )


def compute_weekly_funnel(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute end-of-week funnel counts and week-over-week deltas, from the first change to the last.

    To avoid replaying the ledger for every week, each lead contributes +1 to a status in the week it enters
    and -1 in the week it leaves. A running sum over this small set of aggregated deltas gives the weekly counts.
    """
    weekly_statuses = changes.groupBy(
        F.col("lead_id").alias("id"), week_start(F.col("ts")).alias("changed_in")
    ).agg(F.max_by("status", F.struct(*CHANGE_ORDER)).alias("status"))
    initial_statuses = leads.select(
        "id", "status", week_start(F.col("date_added")).alias("added_in")
    )
    # Window partitions stay small: each lead's changes are already reduced to at most one row per week.
    lead_window = "OVER (PARTITION BY id ORDER BY changed_in)"
    status_periods = initial_statuses.unionByName(
        weekly_statuses, allowMissingColumns=True
    ).selectExpr(
        "status",
        "changed_in",
        f"first(added_in) {lead_window} AS added_in",
        f"lag(status) {lead_window} AS before",
    )
    transition_counts = materialize(
        status_periods.filter("added_in IS NOT NULL")
        .groupBy(
            F.expr("greatest(added_in, changed_in) AS week_start"), "before", "status"
        )
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS leads",
                    "min(changed_in) AS earliest",
                    "max(changed_in) AS latest",
                ),
            )
        )
    )
    deltas = (
        transition_counts.selectExpr(
            "week_start", "stack(2, status, leads, before, -leads) AS (name, step)"
        )
        .filter(f"name IN ({literals(V.STATUSES)})")
        .selectExpr(
            "week_start",
            f"explode(array(name, '{V.TOTAL}')) AS status",
            "step",
            "false AS reported",
        )
    )
    date_spine = (
        transition_counts.selectExpr(
            "sequence(min(earliest), max(latest), INTERVAL 7 DAYS) AS weeks"
        )
        .selectExpr("explode(weeks) AS week_start")
        .selectExpr("week_start", f"explode({_FUNNEL_LABELS})", "0", "true")
    )
    status_window = "OVER (PARTITION BY status ORDER BY week_start)"
    return (
        deltas.union(date_spine)
        .groupBy("status", "week_start")
        .agg(F.sum("step").alias("step"), F.bool_or("reported").alias("reported"))
        .selectExpr("*", f"sum(step) {status_window} AS lead_count")
        .filter("reported")
        .selectExpr(
            "week_start",
            "status",
            "lead_count",
            f"lead_count - lag(lead_count) {status_window} AS week_change",
        )
    )


def render_weekly_sections(funnel: DataFrame) -> DataFrame:
    """Render one Markdown ``section`` per week of ``compute_weekly_funnel`` output, ordered by week."""
    change = F.when(
        F.isnotnull("week_change"), F.format_string("%+d", "week_change")
    ).otherwise("")
    line = concat_parts(
        "| ",
        F.col("status"),
        " | ",
        F.col("lead_count").cast("string"),
        " | ",
        change,
        " |",
    )
    sort_key = F.expr(f"array_position({_FUNNEL_LABELS}, status)")
    lines = F.sort_array(F.collect_list(F.struct(sort_key, line.alias("line"))))["line"]
    section = concat_parts(
        "## Week of ",
        F.col("week_start").cast("string"),
        "\n\n| Status | Leads | Change |\n|---|---:|---:|\n",
        F.array_join(lines, "\n"),
        "\n\n",
    )
    return (
        funnel.groupBy("week_start").agg(section.alias("section")).orderBy("week_start")
    )


def get_send_outcomes(
    leads: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each send event with the lead's next outcome and wait time or, if none, whether a follow-up is due."""
    outcomes = of_known_leads(
        outcome_changes(events).select("lead_id", "ts", "seq", "status"), leads
    )
    with_next_outcome = sliced_window(
        outcomes, "lead_id", ["ts", "seq"], following={"next": "struct(status, ts)"}
    )
    is_overdue = F.col("ts") <= utc_literal(run_time) - days(FOLLOW_UP_DAYS)
    return with_next_outcome.filter(F.col("status") == V.SENT).select(
        "seq",
        "lead_id",
        F.col("ts").alias("sent_at"),
        F.col("next.status").alias("next_status"),
        seconds_between(F.col("ts"), F.col("next.ts"))
        .cast("long")
        .alias("wait_seconds"),
        (F.isnull("next") & is_overdue).alias("follow_up_due"),
    )


def with_first_reply(
    sends: DataFrame, replies: DataFrame, within_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Add ``replied_at`` to sends: the ``ts`` of the lead's first reply from ``sent_at`` to ``within_days`` later.

    Sends and replies are unioned into one timeline rather than joined, avoiding join fan-out on high-volume leads.
    """
    timeline = sends.selectExpr("*", "sent_at AS ts", "false AS is_reply").unionByName(
        replies.selectExpr("lead_id", "ts", "true AS is_reply").distinct(),
        allowMissingColumns=True,
    )
    reply_time = "if(is_reply, ts, NULL)"
    with_next_reply = sliced_window(
        timeline, "lead_id", ["ts", "is_reply", "seq"], following={"reply": reply_time}
    )
    replied_at = F.when(
        F.col("reply") <= F.col("sent_at") + days(within_days), F.col("reply")
    )
    return with_next_reply.filter("NOT is_reply").select(
        *sends.columns, replied_at.alias("replied_at")
    )


def _get_period_starts(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each lead's initial status (null timestamp, so it sorts first) and every change to a different status."""
    initial_statuses = leads.selectExpr("id AS lead_id", "status")
    change_log = of_known_leads(
        changes.select("lead_id", "status", *CHANGE_ORDER), leads
    )
    timeline = change_log.unionByName(initial_statuses, allowMissingColumns=True)
    with_previous_status = sliced_window(
        timeline, "lead_id", CHANGE_ORDER, previous={"status_before": "status"}
    )
    return with_previous_status.filter("status IS DISTINCT FROM status_before")

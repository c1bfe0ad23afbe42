"""Engagement metrics: sessions, navigation flows, funnels, active customers, retention and idle periods.

Requests are pre-aggregated to one row per customer and time bucket before any window partitioned by
customer is applied, so window partition sizes do not depend on a customer's request volume.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from footfall.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    epoch_seconds,
    timestamp_ntz_literal,
    seconds_between,
    week_of,
)
from footfall.operators.requests import CATEGORY_PATH, PRODUCT_PATH, customer_requests
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import consecutive_pairs
from footfall.plans.sizing import limit_task_size
from footfall.plans.workspace import materialize

# Session timeout: a longer gap between requests ends the session.
MAX_GAP_SECONDS = 1800
# Funnel steps: category page, product quote, price curve.
QUOTE_FUNNEL = (CATEGORY_PATH, PRODUCT_PATH, "/mobile/queryPriceCurve")

_CUSTOMER_KEYS = ["app", "corp_id"]


def customer_sessions(
    requests: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return one row per session, with its start and end times, `hits` and number of distinct `paths`.

    A gap of more than `max_gap_seconds` ends a session. Requests are bucketed into slots of that length.
    No such gap fits inside a slot, so only each slot's first and last timestamps need to be compared.
    """
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    slot_path_hits = materialize(
        _aggregate_time_slots(
            requests, max_gap_seconds, count("*").alias("hits"), per=["path"]
        )
    )
    slots = slot_path_hits.groupBy(*_CUSTOMER_KEYS, "slot").agg(*time_bounds)
    slot_sessions = _with_session_number(slots, max_gap_seconds).select(
        *_CUSTOMER_KEYS, "slot", "visit"
    )
    by_session = skew_aware_join(
        slot_path_hits, slot_sessions, [*_CUSTOMER_KEYS, "slot"]
    ).groupBy(*_CUSTOMER_KEYS, "visit")
    return by_session.agg(
        *time_bounds, F.sum("hits").alias("hits"), count_distinct("path").alias("paths")
    ).drop("visit")


def navigation_flows(
    requests: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Count in-session transitions (`moves`) and their distinct `customers` per app, `from_path` and `to_path`.

    Session entries have a null `from_path` and exits a null `to_path`. `share` is the fraction of all transitions
    from the same path. Requests in the same second are ordered by `file_name` and `line_no`.
    """
    order_by = ["ts", "file_name", "line_no"]
    pairs = consecutive_pairs(
        customer_requests(requests), _CUSTOMER_KEYS, order_by, struct("ts", "path")
    )
    # Mark session boundaries with an empty string: no real path is empty, and unlike null it works as a join key.
    previous_path = col("before.path")
    next_path = col("after.path")
    sentinel = lit("")

    def build_transition(from_path: Column, to_path: Column) -> Column:
        return struct(from_path.alias("from_path"), to_path.alias("to_path"))

    is_same_session = (
        seconds_between(col("before.ts"), col("after.ts")) <= max_gap_seconds
    )
    exit_and_entry = array(
        build_transition(previous_path, sentinel), build_transition(sentinel, next_path)
    )
    transitions = when(
        is_same_session, array(build_transition(previous_path, next_path))
    ).otherwise(exit_and_entry)
    by_transition = (
        pairs.select(*_CUSTOMER_KEYS, inline(transitions))
        .dropna()
        .groupBy("app", "from_path", "to_path")
    )
    with limit_task_size(requests.sparkSession):
        flows = materialize(
            by_transition.agg(
                count("*").alias("moves"), count_distinct("corp_id").alias("customers")
            )
        )
    outgoing_totals = flows.groupBy("app", "from_path").agg(
        F.sum("moves").alias("departures")
    )
    return skew_aware_join(flows, outgoing_totals, ["app", "from_path"]).select(
        "app",
        *[nullif(col(name), sentinel).alias(name) for name in ("from_path", "to_path")],
        "moves",
        "customers",
        (col("moves") / col("departures")).alias("share"),
    )


def visit_funnel(
    requests: DataFrame,
    paths: Sequence[str] = QUOTE_FUNNEL,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Count the `sessions` and `customers` that reach each funnel `step`, per app.

    `share` is the session conversion rate from the previous step. Every session reaches step 0, and reaches
    step k if it requests the first k `paths` at strictly increasing timestamps, regardless of requests in
    between. Each slot is first reduced to a mapping from start step to end step, so even an unbounded
    session needs only one small row per slot.
    """
    funnel = lit(list(paths)).cast("array<string>")
    steps = sequence(lit(0), lit(len(paths)))
    event = when(array_contains(funnel, col("path")), struct("ts", "path"))
    slots = _aggregate_time_slots(
        requests, max_gap_seconds, sort_array(collect_set(event)).alias("events")
    )
    slots = slots.withColumn(
        "leads_to",
        transform(steps, lambda step: _advance_funnel(funnel, step, col("events"))),
    )
    slot_transitions = sort_array(collect_list(struct("slot", "leads_to")))
    final_step = aggregate(
        slot_transitions, lit(0), lambda step, slot: slot["leads_to"][step]
    )
    counts = (
        _with_session_number(slots, max_gap_seconds)
        .groupBy(*_CUSTOMER_KEYS, "visit")
        .agg(final_step.alias("reached"))
        .withColumn("step", explode(steps))
        .groupBy(*_CUSTOMER_KEYS, "step")
        .agg(count_if(col("reached") >= col("step")).alias("visits"))
        .groupBy("app", "step")
        .agg(
            F.sum("visits").alias("sessions"),
            count_if(col("visits") > 0).alias("customers"),
        )
    )
    path = get(funnel, col("step") - 1)
    conversion_rate = try_divide(
        "sessions", lag("sessions").over(Window.partitionBy("app").orderBy("step"))
    )
    return counts.select(
        "app",
        "step",
        path.alias("path"),
        "sessions",
        "customers",
        conversion_rate.alias("share"),
    )


def rolling_active_customers(requests: DataFrame) -> DataFrame:
    """Return exact `daily`, trailing `weekly` and `first_time` customer counts per app and day with traffic.

    Each day of use is forward-filled until the customer's next one, for at most a week. This counts a
    customer once in every trailing week without a distinct count over overlapping windows.
    """
    usage_days = (
        customer_requests(requests)
        .select(*_CUSTOMER_KEYS, day_of(col("ts")).alias("used_on"))
        .distinct()
    )
    customer_window = Window.partitionBy(_CUSTOMER_KEYS).orderBy("used_on")
    spans = usage_days.select(
        "app",
        "used_on",
        least(
            datediff(lead("used_on").over(customer_window), "used_on"),
            lit(DAYS_PER_WEEK),
        ).alias("span"),
        lag("used_on").over(customer_window).isNull().alias("is_first"),
    )
    filled_days = spans.withColumn(
        "days_since", explode(sequence(lit(0), col("span") - 1))
    )
    is_usage_day = col("days_since") == 0
    active_counts = filled_days.groupBy(
        "app", date_add("used_on", "days_since").alias("day")
    ).agg(
        count_if(is_usage_day).alias("daily"),
        count("*").alias("weekly"),
        count_if(is_usage_day & col("is_first")).alias("first_time"),
    )
    return active_counts.filter(col("daily") > 0)


def retention_cohorts(requests: DataFrame) -> DataFrame:
    """Return the number and `share` of customers retained `weeks_later`, per app and first-seen weekly cohort."""
    usage_weeks = (
        customer_requests(requests)
        .select(*_CUSTOMER_KEYS, week_of(day_of(col("ts"))).alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    retained_counts = (
        usage_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(_CUSTOMER_KEYS))
        )
        .groupBy("app", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("customers"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("app", "cohort_week"))
    return retained_counts.withColumn("share", col("customers") / cohort_size)


def find_idle_periods(presence: DataFrame, idle_hours: int = 72) -> DataFrame:
    """Return each customer's idle periods longer than `idle_hours`, plus the final open one (null `resumed_at`).

    `presence` has `first_seen` and `last_seen` for each app, customer and day.
    """
    if idle_hours < HOURS_PER_DAY:
        raise ValueError("daily presence cannot show pauses of less than a day")
    resumed_at = lead("first_seen").over(
        Window.partitionBy(_CUSTOMER_KEYS).orderBy("first_seen")
    )
    gaps = presence.select(*_CUSTOMER_KEYS, "last_seen", resumed_at.alias("resumed_at"))
    idle_seconds = seconds_between(col("last_seen"), col("resumed_at"))
    return gaps.filter(
        idle_seconds.isNull() | (idle_seconds > idle_hours * SECONDS_PER_HOUR)
    )


def get_idle_periods_as_of(
    idle_periods: DataFrame, as_of: datetime, idle_hours: int = 72
) -> DataFrame:
    """Return a snapshot of `find_idle_periods` output at `as_of`, keeping periods longer than `idle_hours` by then."""
    snapshot = idle_periods.withColumn(
        "resumed_at",
        when(col("resumed_at") <= timestamp_ntz_literal(as_of), col("resumed_at")),
    )
    idle_seconds = seconds_between(
        col("last_seen"), coalesce("resumed_at", timestamp_ntz_literal(as_of))
    )
    return snapshot.filter(idle_seconds > idle_hours * SECONDS_PER_HOUR)


def _aggregate_time_slots(
    requests: DataFrame, max_gap_seconds: int, agg_expr: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute first and last timestamps and `agg_expr` by customer, `slot` of `max_gap_seconds` and `per` columns."""
    slot = floor(epoch_seconds(col("ts")) / max_gap_seconds).alias("slot")
    by_slot = customer_requests(requests).groupBy(*_CUSTOMER_KEYS, slot, *per)
    return by_slot.agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), agg_expr
    )


def _with_session_number(slots: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Add a `visit` column with each slot's per-customer session number."""
    customer_window = Window.partitionBy(_CUSTOMER_KEYS).orderBy("slot")
    gap_seconds = seconds_between(
        lag("ended_at").over(customer_window), col("started_at")
    )
    flagged_slots = slots.withColumn("after_pause", gap_seconds > max_gap_seconds)
    return flagged_slots.withColumn(
        "visit", count_if("after_pause").over(customer_window)
    )


def _advance_funnel(funnel: Column, start_step: Column, events: Column) -> Column:
    """Return the step reached from `start_step` after sorted `(ts, path)` events, advancing at most once per second."""

    def build_state(step: Column, reached_at: Column) -> Column:
        return struct(step.alias("step"), reached_at.alias("since"))

    def apply_event(state: Column, event: Column) -> Column:
        is_next_step = (event["path"] == get(funnel, state["step"])) & ~event[
            "ts"
        ].eqNullSafe(state["since"])
        return when(
            is_next_step, build_state(state["step"] + 1, event["ts"])
        ).otherwise(state)

    return aggregate(
        events, build_state(start_step, lit(None).cast("timestamp_ntz")), apply_event
    )["step"]

"""Join the decision log to scoring requests and fraud reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.slicing import Slices

MAX_LOGGING_DELAY_SECONDS = 60


def latest_report_agg() -> Column:
    """Return an aggregate for the latest labelled report, as a struct of `reported_at`, `label_id` and `label`.

    Using `max` allows partial aggregation before the shuffle, and the result is unaffected by duplicates or arrival
    order.
    """
    return F.max(
        F.when(F.isnotnull("label"), F.struct("reported_at", "label_id", "label"))
    )


def verdicts(reports: DataFrame) -> DataFrame:
    """Return the latest labelled report for each decision `id`, breaking ties by the highest `label_id`."""
    return (
        reports.filter(F.isnotnull("label"))
        .groupBy(F.col("decision_id").alias("id"))
        .agg(latest_report_agg().alias("report"))
        .select("id", "report.*")
    )


def join_decision_labels(decisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Inner join decisions to their latest reported `label`. Both sides of the join have one row per id."""
    return decisions.join(verdicts(reports).select("id", "label"), "id")


def compute_label_coverage(decisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute label coverage and the mean delay from decision to label, per day and outcome."""
    label_delay = clock.micros("reported_at") - clock.micros("ts")
    return (
        decisions.join(verdicts(reports), "id", "left")
        .groupBy(clock.day("ts").alias("day"), "is_fraud")
        .agg(
            F.count("*").alias("n_decisions"),
            F.count("label").alias("n_labelled"),
            (F.count("label") / F.count("*")).alias("labelled_share"),
            (F.avg(label_delay) / clock.HOUR).alias("mean_wait_hours"),
        )
    )


def with_live_decision(
    requests: DataFrame,
    decisions: DataFrame,
    max_delay_seconds: int = MAX_LOGGING_DELAY_SECONDS,
) -> DataFrame:
    """Add `live`: the first decision with the same card and amount logged 0 to `max_delay_seconds` after the request.

    `live` is a struct of `id`, `model_version` and `is_fraud`, or null if there is no match. This is a forward as-of
    join: requests and decisions are unioned and scanned from newest to oldest, so each request matches only the next
    decision. An equi-join on card and amount would pair every request of a busy card with every decision.
    """
    # Adding 0.0 normalizes -0.0 to 0.0, so that equal amounts have the same hash.
    common_cols = [
        (F.col("amount") + 0.0).alias("_amount"),
        (-clock.micros("ts")).alias("_age"),
    ]
    request_events = requests.select(
        "*", *common_cols, F.col("request_id").alias("_id")
    )
    decision_events = decisions.filter(F.isnotnull("amount")).select(
        "card_id",
        *common_cols,
        F.col("id").alias("_id"),
        F.struct("id", "model_version", "is_fraud").alias("_decision")
    )
    events = request_events.unionByName(decision_events, allowMissingColumns=True)

    age = F.col("_age")
    is_request = F.isnull("_decision")
    next_decision = F.col("_answer")
    slices = Slices.plan(events, ["card_id", "_amount"], [age, is_request, "_id"])
    candidate = F.when(
        ~is_request, F.struct(age, F.bitwise_not("_id").alias("rank"), "_decision")
    )
    live_decision = F.when(
        age - next_decision["_age"] <= max_delay_seconds * clock.SECOND,
        next_decision["_decision"],
    )
    matched_df = accumulate(events, slices, earlier_max={"_answer": candidate})
    return matched_df.filter(is_request).select(
        *requests.columns, live_decision.alias("live")
    )


def find_unmatched_requests(
    requests: DataFrame,
    decisions: DataFrame,
    max_delay_seconds: int = MAX_LOGGING_DELAY_SECONDS,
) -> DataFrame:
    """Return the requests for which `with_live_decision` finds no matching decision."""
    joined_df = with_live_decision(
        requests.select("request_id", "ts", "card_id", "amount"),
        decisions,
        max_delay_seconds,
    )
    return joined_df.filter(F.isnull("live")).drop("live")

"""Maintain a labelled copy of the decision log, updated incrementally from fraud reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.numbers import or_zero
from cardrisk.operators.labels import latest_report_agg
from cardrisk.runtime import run_concurrently, stage
from cardrisk.schemas import LABEL_REPORTS_SCHEMA, conform_to_schema
from cardrisk.sources.merging import (
    build_semi_join_filter,
    append_new_rows,
    compute_load_id,
    build_range_predicate,
)
from cardrisk.sources.tables import Table


def _aggregate_reports_by_decision(reports: DataFrame) -> DataFrame:
    """Return the `latest` report and the report count (`received`) for each decision `id`."""
    by_decision = reports.groupBy(F.col("decision_id").alias("id"))
    return by_decision.agg(
        latest_report_agg().alias("latest"), F.count("*").alias("received")
    )


def _build_labelled_rows(
    decisions: DataFrame, report: Column, n_reports: Column
) -> DataFrame:
    """Project decisions to the labelled log schema, taking the verdict columns from `report`."""
    return decisions.select(
        "id",
        "ts",
        "score",
        "is_fraud",
        report["label"].alias("verdict"),
        report["reported_at"].alias("verdict_at"),
        report["label_id"].alias("label_id"),
        n_reports.alias("n_reports"),
    )


def _current_report() -> Column:
    """Return a labelled row's verdict as a struct matching `latest_report_agg`, or null if it has no verdict."""
    report = F.struct(
        F.col("verdict_at").alias("reported_at"),
        "label_id",
        F.col("verdict").alias("label"),
    )
    return F.when(F.isnotnull("verdict"), report)


class LabelledLog:
    """Three tables in one folder: labelled `decisions`, all ingested `reports`, and `unmatched` reports.

    The result does not depend on how loads are ordered or batched. To recover from a failed load, rerun it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.decisions = Table(spark, f"{folder}/decisions", key=["id"])
        self.reports = Table(spark, f"{folder}/reports")
        self.unmatched = Table(spark, f"{folder}/unmatched")

    def add_decisions(self, decisions: DataFrame) -> None:
        """Append new decisions, labelled with any reports that arrived before them."""
        self.reports.create(LABEL_REPORTS_SCHEMA)
        early_reports = _aggregate_reports_by_decision(
            self.reports.read(build_range_predicate(decisions, decision_id="id"))
        )
        labelled_df = _build_labelled_rows(
            decisions.join(early_reports, "id", "left"),
            F.col("latest"),
            or_zero("received"),
        )
        append_new_rows(self.decisions, labelled_df, "id")

    def apply_reports(self, reports: DataFrame) -> None:
        """Upsert the decisions referenced by new reports. An older report never replaces a newer one."""
        reports = conform_to_schema(reports, LABEL_REPORTS_SCHEMA, "the reports")
        load_id = compute_load_id(reports)
        new_reports = append_new_rows(
            self.reports, reports, "label_id", load_id, repeats=True
        )
        existing_decisions = stage(
            self.decisions.read(
                build_semi_join_filter(new_reports, "id", "decision_id"), before=load_id
            )
        )
        updated_decisions = _build_labelled_rows(
            existing_decisions.join(_aggregate_reports_by_decision(new_reports), "id"),
            F.greatest("latest", _current_report()),
            F.col("n_reports") + F.col("received"),
        )
        unmatched_reports = new_reports.join(
            existing_decisions.select(F.col("id").alias("decision_id")),
            "decision_id",
            "left_anti",
        )
        run_concurrently(
            reports.sparkSession,
            [
                lambda: self.decisions.append(updated_decisions, load_id),
                lambda: self.unmatched.append(
                    unmatched_reports.select(*LABEL_REPORTS_SCHEMA.names), load_id
                ),
            ],
        )

"""Planned requests that still lack a usable document."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattline.operators.documents import gives_points

REQUEST = ["run_date", "dataset", "country"]

NEVER_REQUESTED = "never_requested"
FAILED = "failed"
REJECTED = "rejected"
NO_POINTS = "no_points"


def refetch_plan(plan: DataFrame, responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Requests of `plan` to send again, with the reason and their parameters.

    A request is fulfilled when one of its stored documents gives points. The
    others were never sent, or no document was saved, or all its documents
    break the parsing rules, or they hold no points, as an acknowledgement
    does. `parsed` holds the parsed stored documents of `responses`. The
    coverage gate passes a day with a single saved area, so days that passed
    are listed too.
    """
    sent = responses.select(*REQUEST).distinct().withColumn("sent", F.lit(True))
    held = parsed.groupBy(*REQUEST).agg(F.bool_or(gives_points()).alias("usable"), F.bool_and("rejected").alias("all_rejected"))
    reason = (
        F.when(F.col("sent").isNull(), NEVER_REQUESTED)
        .when(F.col("usable").isNull(), FAILED)
        .when(F.col("all_rejected"), REJECTED)
        .otherwise(NO_POINTS)
    )
    parameters = [c for c in plan.columns if c not in REQUEST]
    return (
        plan.join(sent, REQUEST, "left")
        .join(held, REQUEST, "left")
        .where(~F.coalesce("usable", F.lit(False)))
        .select(*REQUEST, reason.alias("reason"), *parameters)
    )

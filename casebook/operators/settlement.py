"""Settling requests by a list of reviewers' decisions, as if one was taken after the other.

Decisions of all kinds come in one list: visits and sanctions, approvals and rejections.  Which
ones count, and what is left of their effects in the end, follows from aggregates on the
decisions' ids, so no visitor's or request's decisions are gone through one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.keys import allocate_ids, high_water_mark
from casebook.operators.workflows import Db, Outcome, conform, first_per_key, first_reason, patch_rows, rows_for
from casebook.schema import (
    AGENT,
    APPROVED,
    DEPORTATION,
    DEPORTED,
    NEUTRALIZATION,
    NEUTRALIZED,
    PENDING,
    REJECTED,
    VISIT,
    WARNING,
)
from casebook.session import stored

IDENTITY = ["first_name", "second_name", "age", "profession_id", "city", "country"]


def judge_decisions(db: Db, decisions: DataFrame) -> DataFrame:
    """Each decision with its request's type and form, and why it is refused (NULL if it counts).

    Of several valid decisions on one request the lowest id counts.
    """
    requests = rows_for(db["request"], decisions, "request_id").select(
        F.col("id").alias("request_id"), "type_id", F.col("status_id").alias("_stored"), "alien_form_id"
    )
    reviewers = (
        rows_for(db["user_roles"], decisions, "executor_id", "user_id")
        .filter(F.col("role_id") == AGENT)
        .select(F.col("user_id").alias("executor_id"), F.lit(True).alias("_agent"))
        .distinct()
    )
    unnamed = F.col("first_name").isNull() | F.col("age").isNull() | (F.col("age") < 0)
    judged = decisions.join(requests, "request_id", "left").join(reviewers, "executor_id", "left")
    judged = judged.withColumn(
        "reason",
        first_reason(
            (F.col("type_id").isNull(), "unknown request"),
            (F.col("_stored").isNull() | (F.col("_stored") != PENDING), "not pending"),
            (F.col("status_id").isNull() | ~F.col("status_id").isin(APPROVED, REJECTED), "no decision"),
            (F.col("_agent").isNull(), "not decided by an agent"),
            ((F.col("status_id") == APPROVED) & (F.col("type_id") == VISIT) & unnamed, "no identity"),
        ),
    )
    first = first_per_key(judged.filter("reason IS NULL"), ["request_id"], "id").withColumn("_first", F.lit(True))
    late = F.when(F.col("_first").isNull(), F.lit("already decided"))
    return judged.join(first, "id", "left").select(
        *decisions.columns, "type_id", "alien_form_id", F.coalesce("reason", late).alias("reason")
    )


def _latest(value: Column, *types: int) -> Column:
    """``value`` of the last decision of these types, in a struct: NULL only if there is none."""
    return F.max_by(F.struct(value.alias("value")), F.when(F.col("type_id").isin(*types), F.col("id")))


def settle_requests(db: Db, decisions: DataFrame) -> Outcome:
    """Carry out decisions (id, request_id, executor_id, status_id, decided_on and, for an
    approved visit, first_name, second_name, age, profession, city, country) in id order.

    A request takes the status and executor of the decision that counts.  An approval acts on
    every visitor record of the account that owns the request's form: a visit gives the cover
    identity, a warning adds a warning, neutralization and deportation change the status, and
    deportation the departure date.  Where approvals touch the same column the last one stays,
    NULLs included.  Results are the records acted on as they are in the end, with the number
    of warnings added; rejects are the refused decisions with their reason.
    """
    judged = stored(judge_decisions(db, decisions), "judged-decisions")
    applied = judged.filter("reason IS NULL")
    approved = applied.filter((F.col("status_id") == APPROVED) & F.col("type_id").between(VISIT, DEPORTATION))
    owners = rows_for(db["alien_form"], approved, "alien_form_id").select(F.col("id").alias("alien_form_id"), "user_id")
    professions = db["profession"].groupBy(F.col("name").alias("profession")).agg(F.min("id").alias("profession_id"))
    acts = stored(approved.join(owners, "alien_form_id").join(professions, "profession", "left"), "approved-decisions")

    status = F.when(F.col("type_id") == NEUTRALIZATION, NEUTRALIZED).otherwise(DEPORTED).cast("long")
    ends = stored(
        acts.groupBy("user_id").agg(
            _latest(F.struct(*IDENTITY), VISIT).alias("_identity"),
            _latest(status, NEUTRALIZATION, DEPORTATION).alias("_status"),
            _latest(F.col("decided_on"), DEPORTATION).alias("_departure"),
            F.count_if(F.col("type_id") == WARNING).alias("n_warnings"),
        ),
        "final-effects",
    )
    changes = {c: ("_identity", f"_identity.value.{c}") for c in IDENTITY}
    changes |= {"alien_status_id": ("_status", "_status.value"), "departure_date": ("_departure", "_departure.value")}
    table = db["alien_info"]
    joined = table.join(ends, "user_id", "left").select(
        *(
            F.when(F.col(changes[c][0]).isNotNull(), F.col(changes[c][1])).otherwise(F.col(c)).alias(c)
            if c in changes
            else c
            for c in table.columns
        ),
        "n_warnings",
    )
    touched = joined.filter(F.col("n_warnings").isNotNull())

    warned = acts.filter(F.col("type_id") == WARNING).select(F.col("id").alias("_decision"), "user_id", "request_id", "decided_on")
    records = rows_for(table, warned, "user_id", "user_id").select(F.col("id").alias("alien_id"), "user_id")
    warnings = allocate_ids(warned.join(records, "user_id"), ["_decision", "alien_id"], high_water_mark(db["warning"]), "id")
    warnings = warnings.withColumns(
        {
            "name": F.lit("WARNING"),
            "description": F.concat(F.lit("sanction request "), F.col("request_id")),
            "warning_date": F.col("decided_on"),
        }
    )
    settled = applied.select(F.col("request_id").alias("id"), "status_id", "executor_id")
    return Outcome(
        touched.select(F.col("id").alias("alien_info_id"), "alien_status_id", "departure_date", *IDENTITY, "n_warnings"),
        appends={"warning": conform(warnings, "warning")},
        replaces={"request": patch_rows(db["request"], settled), "alien_info": joined.select(*table.columns)},
        rejects=judged.filter("reason IS NOT NULL"),
    )

"""Request views: the pending-visit queue, visit details, pending forms, agents' work queue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.columns import code_name
from casebook.operators.keys import positions
from casebook.operators.skills import with_skill_names
from casebook.schema import PENDING, REQUEST_STATUSES, REQUEST_TYPES, VISIT


def pending_visit_requests(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["request"].filter((F.col("type_id") == VISIT) & (F.col("status_id") == PENDING))


def pending_visits(db: Mapping[str, DataFrame]) -> DataFrame:
    """PENDING VISIT requests of existing creators, with ``rank`` in request id order.

    The rank is a distributed gap-free numbering, not a single-task window.  Requests are
    numbered before they meet their creators, so names and photos are not moved for it.
    """
    accounts = db["app_user"].select(F.col("id").alias("creator_id"), "username", "user_photo")
    requests = pending_visit_requests(db).select(
        F.col("id").alias("request_id"), "creator_id", F.to_date("create_date").alias("date")
    )
    known = requests.join(accounts.select("creator_id"), "creator_id", "left_semi")
    return positions(known, ["request_id"], name="rank").join(accounts, "creator_id").select(
        "request_id",
        "creator_id",
        "date",
        F.lit(REQUEST_STATUSES[PENDING]).alias("status"),
        F.lit(REQUEST_TYPES[VISIT]).alias("type"),
        "username",
        "user_photo",
        "rank",
    )


def visit_details(db: Mapping[str, DataFrame], with_photo: bool = False) -> DataFrame:
    """Each PENDING VISIT with its form, planet, creator and known declared skills.

    ``with_photo`` adds the creator's ``user_photo`` for exports.
    """
    requests = pending_visit_requests(db).select(
        F.col("id").alias("request_id"), "creator_id", "create_date", "alien_form_id"
    )
    # Skill names are resolved only for forms with a pending visit, keyed by form id, so
    # the join to the requests that follows reuses the same partitioning.
    forms = (
        db["alien_form"]
        .select(F.col("id").alias("alien_form_id"), "planet_id", "visit_purpose", "stay_time", "comment", "skills")
        .join(requests.select("alien_form_id"), "alien_form_id", "left_semi")
    )
    named = with_skill_names(forms.withColumnRenamed("alien_form_id", "id"), db["skill"]).withColumnRenamed(
        "id", "alien_form_id"
    )
    planets = db["planet"].select(F.col("id").alias("planet_id"), F.col("name").alias("planet_name"), "race")
    accounts = db["app_user"].select(F.col("id").alias("creator_id"), "username", "user_photo")
    rows = requests.join(named, "alien_form_id").join(planets, "planet_id").join(accounts, "creator_id")
    return rows.select(
        "request_id",
        "creator_id",
        F.to_date("create_date").alias("date"),
        "alien_form_id",
        "planet_id",
        "planet_name",
        "race",
        "visit_purpose",
        "stay_time",
        "comment",
        "username",
        *(["user_photo"] if with_photo else []),
        "skills",
    )


def pending_forms(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per applicant, the lowest-id form that has a PENDING request of any type.

    The lowest form per user is a ``min`` over a struct, which aggregates partially on
    the map side, so a user with very many forms does not land in one task whole.
    """
    pending = db["request"].filter(F.col("status_id") == PENDING).select(F.col("alien_form_id").alias("id"))
    planets = db["planet"].select(F.col("id").alias("planet_id"), F.col("name").alias("planet_name"))
    candidates = db["alien_form"].join(pending, "id", "left_semi").join(planets, "planet_id")
    first = candidates.groupBy("user_id").agg(
        F.min(F.struct("id", "planet_name", "visit_purpose", "stay_time", "comment", "skills")).alias("f")
    )
    chosen = first.select("user_id", "f.*")
    named = with_skill_names(chosen, db["skill"])
    return named.select(
        "user_id",
        F.col("id").alias("alien_form_id"),
        "planet_name",
        "visit_purpose",
        "stay_time",
        "comment",
        "skills",
    )


def agent_work_queue(db: Mapping[str, DataFrame], type_id: int | None = None) -> DataFrame:
    """Every unassigned request once (NULL agent), plus each executor's own requests of
    ``type_id`` (any type when NULL).  Status is not filtered; creators must exist.

    An unassigned request has no executor, so one pass over the requests gives both.
    """
    accounts = db["app_user"].select(F.col("id").alias("creator_id"), F.col("username").alias("creator"))
    requests = (
        db["request"]
        .filter(F.col("type_id").isin(list(REQUEST_TYPES)) & F.col("status_id").isin(list(REQUEST_STATUSES)))
        .join(accounts, "creator_id")
    )
    if type_id is not None:
        requests = requests.filter(F.col("executor_id").isNull() | (F.col("type_id") == type_id))
    return requests.select(
        F.col("executor_id").alias("agent_user_id"),
        F.col("id").alias("request_id"),
        "creator",
        code_name("type_id", REQUEST_TYPES).alias("request_type"),
        code_name("status_id", REQUEST_STATUSES).alias("request_status"),
        "create_date",
        "alien_form_id",
    )


def request_outcomes(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per request type and month filed (NULL for undated requests): requests filed and
    how many are pending, approved, rejected or have no status.  One aggregation with
    conditional counts; partial aggregation runs before the shuffle."""
    from casebook.schema import APPROVED, REJECTED

    requests = db["request"].select(
        "type_id", "status_id", F.trunc(F.to_date("create_date"), "month").alias("month")
    )
    counted = requests.groupBy("type_id", "month").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status_id") == PENDING, 1)).alias("n_pending"),
        F.count(F.when(F.col("status_id") == APPROVED, 1)).alias("n_approved"),
        F.count(F.when(F.col("status_id") == REJECTED, 1)).alias("n_rejected"),
        F.count(F.when(F.col("status_id").isNull(), 1)).alias("n_no_status"),
    )
    return counted.select(
        code_name("type_id", REQUEST_TYPES).alias("request_type"),
        "month",
        "n_requests",
        "n_pending",
        "n_approved",
        "n_rejected",
        "n_no_status",
    )

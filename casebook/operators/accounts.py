"""Account views: credentials, roles, agent and visitor records, sign-in profiles, warnings.

Lookups for a single id in an interactive service become views over all ids here; to
narrow one, semi-join it with a DataFrame of keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.columns import code_name
from casebook.schema import AGENT, ALIEN, ALIEN_STATUSES, ROLES


def match_credentials(db: Mapping[str, DataFrame], attempts: DataFrame) -> DataFrame:
    """(attempt, account) for every account whose username and hash equal the attempt's.

    ``attempts`` holds (attempt_id, username, passw_hash).  An equi-join on both
    columns: NULL never matches and the hash is never returned.
    """
    users = db["app_user"]
    accounts = users.select(F.col("id").alias("user_id"), "username", "passw_hash", "user_photo")
    return attempts.join(accounts, ["username", "passw_hash"]).select("attempt_id", "user_id", "username", "user_photo")


def role_grants(db: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (user_id, role_id) grants of a known role to an existing account."""
    grants = db["user_roles"].filter(F.col("role_id").isin(list(ROLES)) & F.col("user_id").isNotNull())
    accounts = db["app_user"].select(F.col("id").alias("user_id"))
    return grants.select("user_id", "role_id").distinct().join(accounts, "user_id", "left_semi")


def holders(db: Mapping[str, DataFrame], role_id: int) -> DataFrame:
    """Distinct ids of existing accounts holding ``role_id``."""
    return role_grants(db).filter(F.col("role_id") == role_id).select("user_id")


def roles_of_users(db: Mapping[str, DataFrame]) -> DataFrame:
    return role_grants(db).select("user_id", code_name("role_id", ROLES).alias("role"))


def users_with_role(db: Mapping[str, DataFrame]) -> DataFrame:
    accounts = db["app_user"].select(F.col("id").alias("user_id"), "username", "user_photo")
    return role_grants(db).join(accounts, "user_id").select(
        code_name("role_id", ROLES).alias("role"), F.col("user_id").alias("id"), "username", "user_photo"
    )


def alien_accounts(db: Mapping[str, DataFrame]) -> DataFrame:
    """Visitor records with a known status, for accounts holding the ALIEN role."""
    records = db["alien_info"].filter(F.col("alien_status_id").isin(list(ALIEN_STATUSES)))
    return records.join(holders(db, ALIEN), "user_id", "left_semi").select(
        "user_id",
        F.col("id").alias("alien_info_id"),
        "departure_date",
        code_name("alien_status_id", ALIEN_STATUSES).alias("status"),
    )


def agent_accounts(db: Mapping[str, DataFrame]) -> DataFrame:
    """Agent records, living or dead, for accounts holding the AGENT role."""
    return db["agent_info"].join(holders(db, AGENT), "user_id", "left_semi").select(
        "user_id", F.col("id").alias("agent_info_id"), "nickname", "is_alive"
    )


def resolve_profiles(db: Mapping[str, DataFrame], attempts: DataFrame) -> DataFrame:
    """Sign-in outcome per attempt: 'agent' beats 'alien', then 'no role', or 'no match'.

    The matched account is the lowest id with the same name and hash.  An agent's
    profile is its living record first, then the lowest id; a visitor's the lowest id.
    Every step is an aggregate per account followed by a left join, so nothing is
    collected per attempt.
    """
    users = db["app_user"]
    accounts = (
        users.filter(F.col("username").isNotNull() & F.col("passw_hash").isNotNull())
        .groupBy("username", "passw_hash")
        .agg(F.min("id").alias("user_id"))
    )
    flags = (
        db["user_roles"]
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.col("role_id") == AGENT).alias("is_agent"),
            F.max(F.col("role_id") == ALIEN).alias("is_alien"),
        )
    )
    agent_profile = (
        db["agent_info"]
        .groupBy("user_id")
        .agg(F.min(F.struct((~F.coalesce("is_alive", F.lit(False))).alias("dead"), "id", "nickname")).alias("a"))
        .select("user_id", F.col("a.id").alias("agent_profile"), F.col("a.nickname").alias("agent_nickname"))
    )
    alien_profile = db["alien_info"].groupBy("user_id").agg(F.min("id").alias("alien_profile"))
    matched = attempts.join(accounts, ["username", "passw_hash"], "left")
    joined = (
        matched.join(flags, "user_id", "left")
        .join(agent_profile, "user_id", "left")
        .join(alien_profile, "user_id", "left")
    )
    outcome = (
        F.when(F.col("user_id").isNull(), "no match")
        .when(F.coalesce("is_agent", F.lit(False)), "agent")
        .when(F.coalesce("is_alien", F.lit(False)), "alien")
        .otherwise("no role")
    )
    return joined.withColumn("outcome", outcome).select(
        "attempt_id",
        "user_id",
        "outcome",
        F.when(F.col("outcome") == "agent", F.col("agent_profile"))
        .when(F.col("outcome") == "alien", F.col("alien_profile"))
        .alias("profile_id"),
        F.when(F.col("outcome") == "agent", F.col("agent_nickname")).alias("nickname"),
    )


def user_warnings(db: Mapping[str, DataFrame]) -> DataFrame:
    """Warnings issued to each account's visitor records."""
    records = db["alien_info"].select(F.col("id").alias("alien_id"), "user_id")
    return db["warning"].join(records, "alien_id").select(
        "user_id", F.col("id").alias("warning_id"), "name", "description", "warning_date"
    )

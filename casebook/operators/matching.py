"""Matching skills to professions: relational division at scale.

A profession matches a skill set when every skill it requires is in the set.  Joining
every held skill to every profession that needs it emits holders x requirers rows per
skill, and the commonest skills are held by nearly everyone.  Instead each profession
is anchored on its *rarest* required skill (rarity measured on the sets themselves):
only sets holding that anchor become candidates, and each candidate is verified with
``forall`` against the set gathered per holder.  Sets are bounded by the skill
dimension, so gathering one per holder never grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.skills import form_skill_links, user_skills


def requirements(db: Mapping[str, DataFrame]) -> DataFrame:
    """(profession_id, skill_id): distinct required skills that exist."""
    needed = db["profession"].select(
        F.col("id").alias("profession_id"), F.explode("required_skill_ids").alias("skill_id")
    )
    skills = db["skill"].select(F.col("id").alias("skill_id"))
    return needed.join(skills, "skill_id", "left_semi").distinct()


def profession_requirements(db: Mapping[str, DataFrame]) -> DataFrame:
    """Professions requiring at least one existing skill, most demanding first.

    The profession table is a fixed dimension, so ranking it with one window is bounded.
    """
    counts = requirements(db).groupBy("profession_id").agg(F.count(F.lit(1)).alias("n_skills"))
    names = db["profession"].select(F.col("id").alias("profession_id"), "name")
    return counts.join(names, "profession_id").select(
        F.col("profession_id").alias("id"),
        "name",
        "n_skills",
        F.row_number().over(Window.orderBy(F.desc("n_skills"), "profession_id")).cast("long").alias("rank"),
    )


def match_sets(members: DataFrame, required: DataFrame, set_col: str = "set_id") -> DataFrame:
    """Relational division: (set, profession, n_skills, rank) where every required skill
    of the profession is a member of the set.

    ``members`` has (set_col, skill_id), ``required`` has (profession_id, skill_id).
    Members are gathered once into one array per set; skill rarity and the anchor
    candidates both come from exploding those arrays, and each candidate row already
    carries its set for the ``forall`` check, so the members are computed only once.
    """
    sets = (
        members.filter(F.col("skill_id").isNotNull())
        .groupBy(set_col)
        .agg(F.collect_set("skill_id").alias("_members"))
    )
    held = sets.select(set_col, "_members", F.explode("_members").alias("skill_id"))
    frequency = held.groupBy("skill_id").agg(F.count(F.lit(1)).alias("_holders"))
    plans = (
        required.join(frequency, "skill_id", "left")
        .groupBy("profession_id")
        .agg(
            F.sort_array(F.collect_set("skill_id")).alias("_required"),
            F.min(F.struct(F.coalesce("_holders", F.lit(0)).alias("h"), F.col("skill_id").alias("s"))).alias("_anchor"),
        )
        .select(
            "profession_id",
            "_required",
            F.size("_required").cast("long").alias("n_skills"),
            F.col("_anchor.s").alias("skill_id"),
        )
    )
    # One row for each profession, a fixed table: broadcast, so that no set is shuffled by skill.
    matched = held.join(F.broadcast(plans), "skill_id").filter(
        F.forall("_required", lambda s: F.array_contains(F.col("_members"), s))
    )
    order = Window.partitionBy(set_col).orderBy(F.desc("n_skills"), "profession_id")
    return matched.select(
        set_col,
        "profession_id",
        "n_skills",
        F.row_number().over(order).cast("long").alias("rank"),
    )


def professions_for_skills(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per application form (its known skills as the set), the professions it satisfies."""
    forms = db["alien_form"].select("id", "skills")
    members = form_skill_links(forms, db["skill"]).select(F.col("alien_form_id").alias("set_id"), "skill_id")
    return match_sets(members, requirements(db))


def professions_for_users(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per user (skills pooled over all forms), the professions they qualify for."""
    members = user_skills(db)
    matched = match_sets(members, requirements(db), set_col="user_id")
    names = db["profession"].select(F.col("id").alias("profession_id"), "name")
    return matched.join(names, "profession_id").select(
        "user_id", F.col("profession_id").alias("id"), "name", "rank"
    )


def profession_demand(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per profession needing an existing skill: users qualifying, and users ranking it first."""
    matches = professions_for_users(db)
    counts = matches.groupBy(F.col("id").alias("profession_id")).agg(
        F.count(F.lit(1)).alias("n_qualified"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("n_top"),
    )
    wanted = requirements(db).select("profession_id").distinct()
    names = db["profession"].select(F.col("id").alias("profession_id"), "name")
    return (
        wanted.join(names, "profession_id")
        .join(counts, "profession_id", "left")
        .select(
            "profession_id",
            "name",
            F.coalesce("n_qualified", F.lit(0)).cast("long").alias("n_qualified"),
            F.coalesce("n_top", F.lit(0)).cast("long").alias("n_top"),
        )
    )

"""Declared skills: linking an application's comma-separated skill text to the skill table.

An item counts when, trimmed of white space, it equals a skill name exactly (case and
accents matter, no Unicode normalization).  Items are exploded per form and joined to
the skill dimension, so the work grows with the forms, never with a driver-side list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.columns import skill_items


def empty_names():
    """An empty array of skill names."""
    return F.array().cast("array<string>")


def form_skill_links(forms: DataFrame, skill: DataFrame) -> DataFrame:
    """One row per distinct (alien_form_id, skill_id) a form names, with the skill name."""
    items = forms.select(
        F.col("id").alias("alien_form_id"),
        F.explode(F.array_distinct(skill_items("skills"))).alias("name"),
    )
    known = skill.select(F.col("id").alias("skill_id"), "name").filter(F.col("name").isNotNull())
    return items.join(known, "name").select("alien_form_id", "skill_id", "name").distinct()


def form_skill_names(forms: DataFrame, skill: DataFrame) -> DataFrame:
    """Sorted distinct known skill names per form, only for forms naming at least one."""
    items = forms.select(
        F.col("id").alias("alien_form_id"),
        F.explode(F.array_distinct(skill_items("skills"))).alias("name"),
    )
    known = skill.select("name").filter(F.col("name").isNotNull()).distinct()
    return (
        items.join(known, "name", "left_semi")
        .groupBy("alien_form_id")
        .agg(F.sort_array(F.collect_set("name")).alias("skills"))
    )


def with_skill_names(forms: DataFrame, skill: DataFrame, column: str = "skills") -> DataFrame:
    """``forms`` (keyed by ``id``) with its known skill names; an empty array when none."""
    names = form_skill_names(forms, skill).withColumnRenamed("skills", "_known")
    out = forms.join(names, forms["id"] == names["alien_form_id"], "left").drop("alien_form_id")
    return out.drop(column).withColumn(column, F.coalesce("_known", empty_names())).drop("_known")


def form_skills(db) -> DataFrame:
    """Every form with its known skill names, sorted; empty array, never NULL."""
    forms = db["alien_form"].select("id", "skills")
    out = with_skill_names(forms, db["skill"])
    return out.select(F.col("id").alias("alien_form_id"), "skills")


def user_skills(db) -> DataFrame:
    """Distinct (user_id, skill_id) declared on any of a user's forms, whatever their fate."""
    items = db["alien_form"].select("user_id", F.explode(F.array_distinct(skill_items("skills"))).alias("name"))
    known = db["skill"].select(F.col("id").alias("skill_id"), "name").filter(F.col("name").isNotNull())
    return items.join(known, "name").select("user_id", "skill_id").distinct()


def attach_form_skills(db) -> DataFrame:
    """The form-skill link table: one row per distinct (alien_form_id, skill_id)."""
    forms = db["alien_form"].select("id", "skills")
    return form_skill_links(forms, db["skill"]).select("alien_form_id", "skill_id")

"""Registry tables from a normalised relational database.

Such a database keeps required and declared skills in link tables, cover identities and
places in tables of their own, and roles, types and statuses as rows with ids it chose
itself.  ``from_relational`` turns those tables into the twelve of a registry snapshot, and
``from_dump`` takes visitors and professions from a dump that has several tables' rows in one.
A column that the layout should have and a table lacks is an error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.schema import ALIEN_STATUSES, REQUEST_STATUSES, REQUEST_TYPES, ROLES, SCHEMAS

RELATIONAL_TABLES = (
    "user",
    "role",
    "user_roles",
    "request_type",
    "request_status",
    "planet",
    "skill",
    "profession",
    "skill_in_profession",
    "location",
    "alien_status",
    "alien_personality",
    "alien_form",
    "skill_in_alien_form",
    "request",
    "agent_info",
    "alien_info",
    "warning",
    "agent_alien",
    "tracking_report",
)


#: The tables of a dump and their columns.
DUMPED_TABLES = {
    "alien_info": ("id", "departure_date", "alien_status_id", "user_id", "personality_id"),
    "alien_personality": ("id", "first_name", "second_name", "age", "profession_id", "location_id"),
    "location": ("id", "city", "country"),
    "skill_in_profession": ("id", "profession_id", "skill_id"),
}


def _coded(rows: DataFrame, column: str, names: DataFrame, codes: dict[int, str]) -> DataFrame:
    """``rows`` with the database's id in ``column`` replaced by the registry's code of that name."""
    code = F.create_map(*[F.lit(x) for value, name in codes.items() for x in (name, value)])
    lookup = names.select(F.col("id").alias(column), code[F.col("name")].alias("_code"))
    return rows.join(lookup, column, "left").withColumn(column, F.col("_code")).drop("_code")


def _declared(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the registry's columns of ``table``."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def with_required_skills(professions: DataFrame, links: DataFrame) -> DataFrame:
    """Professions with the distinct skills that the link table requires, an empty array if none."""
    required = links.groupBy(F.col("profession_id").alias("id")).agg(
        F.sort_array(F.collect_set("skill_id")).alias("_required")
    )
    return professions.join(required, "id", "left").withColumn(
        "required_skill_ids", F.coalesce("_required", F.array().cast("array<bigint>"))
    )


def with_identities(visitors: DataFrame, identities: DataFrame, places: DataFrame) -> DataFrame:
    """Visitor records with the cover identity and place that they refer to, NULLs if none."""
    places = places.select(F.col("id").alias("location_id"), "city", "country")
    given = identities.join(places, "location_id", "left").select(
        F.col("id").alias("personality_id"), "first_name", "second_name", "age", "profession_id", "city", "country"
    )
    return visitors.join(given, "personality_id", "left")


def split_dump(dump: DataFrame) -> dict[str, DataFrame]:
    """The tables of a dump, whose ``table_name`` says which one a row belongs to.

    Rows of other tables are left out; a missing column is an error that names all of them.
    """
    needed = {"table_name"}.union(*DUMPED_TABLES.values())
    if missing := sorted(needed.difference(dump.columns)):
        raise ValueError(f"the dump lacks {', '.join(missing)}")
    return {name: dump.filter(F.col("table_name") == name).select(*columns) for name, columns in DUMPED_TABLES.items()}


def from_dump(dump: DataFrame, professions: DataFrame) -> dict[str, DataFrame]:
    """The registry's ``alien_info`` and ``profession`` from a dump of an older registry.

    Every visitor record is kept, with the values it has; statuses are the registry's codes
    already.  ``professions`` gives ids and names, the dump the skills they require.
    """
    tables = split_dump(dump)
    visitors = with_identities(tables["alien_info"], tables["alien_personality"], tables["location"])
    found = {
        "alien_info": visitors,
        "profession": with_required_skills(professions.select("id", "name"), tables["skill_in_profession"]),
    }
    return {name: _declared(name, rows) for name, rows in found.items()}


def from_relational(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The registry's tables, from DataFrames named as in ``RELATIONAL_TABLES``.

    A profession without required skills gets an empty array, a form without declared
    skills an empty text.  Declared skills become a comma-separated text, as applicants
    write them.  The database does not record when a report was filed, so ``filed_at`` is
    NULL.
    """
    professions = with_required_skills(tables["profession"], tables["skill_in_profession"])

    declared = (
        tables["skill_in_alien_form"]
        .join(tables["skill"].select(F.col("id").alias("skill_id"), "name"), "skill_id")
        .groupBy(F.col("alien_form_id").alias("id"))
        .agg(F.array_join(F.sort_array(F.collect_set("name")), ",").alias("_declared"))
    )
    forms = tables["alien_form"].join(declared, "id", "left").withColumn("skills", F.coalesce("_declared", F.lit("")))

    visitors = with_identities(tables["alien_info"], tables["alien_personality"], tables["location"])
    requests = _coded(tables["request"], "type_id", tables["request_type"], REQUEST_TYPES)

    found = {
        "planet": tables["planet"],
        "skill": tables["skill"],
        "profession": professions,
        "app_user": tables["user"],
        "user_roles": _coded(tables["user_roles"], "role_id", tables["role"], ROLES),
        "agent_info": tables["agent_info"],
        "alien_form": forms,
        "alien_info": _coded(visitors, "alien_status_id", tables["alien_status"], ALIEN_STATUSES),
        "request": _coded(requests, "status_id", tables["request_status"], REQUEST_STATUSES),
        "agent_alien": tables["agent_alien"],
        "tracking_report": tables["tracking_report"].withColumn("filed_at", F.lit(None)),
        "warning": tables["warning"],
    }
    return {name: _declared(name, rows) for name, rows in found.items()}

"""Declared table schemas, fixed code lists and constraint metadata.

The metadata here drives the data-quality rules (not null, length, unique, foreign key)
and the cascading delete, so those operators stay generic over tables and columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
BIN = T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "planet": _struct(("id", L), ("name", S), ("race", S)),
    "skill": _struct(("id", L), ("name", S)),
    "profession": _struct(("id", L), ("name", S), ("required_skill_ids", T.ArrayType(L))),
    "app_user": _struct(("id", L), ("username", S), ("passw_hash", S), ("user_photo", BIN)),
    "user_roles": _struct(("id", L), ("user_id", L), ("role_id", L)),
    "agent_info": _struct(("id", L), ("user_id", L), ("nickname", S), ("is_alive", B)),
    "alien_form": _struct(
        ("id", L),
        ("user_id", L),
        ("planet_id", L),
        ("visit_purpose", S),
        ("stay_time", I),
        ("comment", S),
        ("skills", S),
    ),
    "alien_info": _struct(
        ("id", L),
        ("user_id", L),
        ("alien_status_id", L),
        ("departure_date", D),
        ("first_name", S),
        ("second_name", S),
        ("age", I),
        ("profession_id", L),
        ("city", S),
        ("country", S),
    ),
    "request": _struct(
        ("id", L),
        ("creator_id", L),
        ("executor_id", L),
        ("type_id", L),
        ("status_id", L),
        ("create_date", TS),
        ("alien_form_id", L),
    ),
    "agent_alien": _struct(
        ("id", L), ("alien_info_id", L), ("agent_info_id", L), ("start_date", D), ("end_date", D)
    ),
    "tracking_report": _struct(
        ("id", L),
        ("agent_alien_id", L),
        ("report_date", D),
        ("behavior", I),
        ("description", S),
        ("filed_at", TS),
    ),
    "warning": _struct(
        ("id", L), ("alien_id", L), ("name", S), ("description", S), ("warning_date", D)
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Fixed code lists: code -> name, as stored in the registry.
ROLES = {1: "AGENT", 2: "ALIEN"}
REQUEST_TYPES = {1: "VISIT", 2: "WARNING", 3: "NEUTRALIZATION", 4: "DEPORTATION"}
REQUEST_STATUSES = {1: "PENDING", 2: "APPROVED", 3: "REJECTED"}
ALIEN_STATUSES = {1: "NOT ON EARTH", 2: "ON EARTH", 3: "DEPORTED", 4: "NEUTRALIZED"}

AGENT, ALIEN = 1, 2
VISIT, WARNING, NEUTRALIZATION, DEPORTATION = 1, 2, 3, 4
PENDING, APPROVED, REJECTED = 1, 2, 3
NOT_ON_EARTH, ON_EARTH, DEPORTED, NEUTRALIZED = 1, 2, 3, 4

# Columns that must hold a value.
REQUIRED: dict[str, tuple[str, ...]] = {
    "app_user": ("username", "passw_hash"),
    "planet": ("name",),
    "skill": ("name",),
    "profession": ("name",),
    "alien_form": ("user_id", "visit_purpose", "stay_time"),
    "agent_info": ("nickname", "is_alive"),
    "agent_alien": ("start_date",),
    "tracking_report": ("report_date", "behavior"),
    "warning": ("alien_id", "name"),
}

# Longest allowed text, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "app_user": {"username": 64, "passw_hash": 64},
    "planet": {"name": 64, "race": 64},
    "skill": {"name": 32},
    "profession": {"name": 64},
    "alien_form": {"visit_purpose": 64},
    "agent_info": {"nickname": 64},
    "alien_info": {"first_name": 64, "second_name": 64, "city": 64, "country": 64},
    "warning": {"name": 64},
}

# Unique keys besides each table's id.
UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "app_user": (("username",),),
    "planet": (("name",),),
    "skill": (("name",),),
    "profession": (("name",),),
    "user_roles": (("user_id", "role_id"),),
}


@dataclass(frozen=True)
class ForeignKey:
    """``table.column`` references ``parent.id``; ``on_delete`` is cascade, set null
    or, for an array of keys, take out."""

    table: str
    column: str
    parent: str
    on_delete: str = "cascade"


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("user_roles", "user_id", "app_user"),
    ForeignKey("agent_info", "user_id", "app_user"),
    ForeignKey("alien_form", "user_id", "app_user"),
    ForeignKey("alien_info", "user_id", "app_user"),
    ForeignKey("request", "creator_id", "app_user", "set null"),
    ForeignKey("request", "executor_id", "app_user", "set null"),
    ForeignKey("alien_form", "planet_id", "planet", "set null"),
    ForeignKey("alien_info", "profession_id", "profession", "set null"),
    ForeignKey("request", "alien_form_id", "alien_form"),
    ForeignKey("warning", "alien_id", "alien_info"),
    ForeignKey("agent_alien", "alien_info_id", "alien_info"),
    ForeignKey("agent_alien", "agent_info_id", "agent_info"),
    ForeignKey("tracking_report", "agent_alien_id", "agent_alien"),
)

# Arrays of keys; a deleted parent's id is taken out of the array.
ARRAY_KEYS: tuple[ForeignKey, ...] = (ForeignKey("profession", "required_skill_ids", "skill", "take out"),)

# Columns holding a code from a fixed list, with the allowed codes.
CODE_COLUMNS: dict[str, dict[str, tuple[int, ...]]] = {
    "user_roles": {"role_id": tuple(ROLES)},
    "request": {"type_id": tuple(REQUEST_TYPES), "status_id": tuple(REQUEST_STATUSES)},
    "alien_info": {"alien_status_id": tuple(ALIEN_STATUSES)},
}


def reference_columns(table: str) -> list[str]:
    """Columns ending in ``_id`` other than the key itself."""
    return [f.name for f in SCHEMAS[table].fields if f.name.endswith("_id") and f.name != "id"]


def delete_order() -> list[str]:
    """Tables with parents before children along the foreign keys (the graph is acyclic)."""
    order: list[str] = []
    pending = set(TABLES)
    while pending:
        ready = sorted(
            t
            for t in pending
            if all(fk.parent not in pending or fk.parent == t for fk in FOREIGN_KEYS if fk.table == t)
        )
        if not ready:
            raise ValueError("foreign keys form a cycle")
        order.extend(ready)
        pending -= set(ready)
    return order

"""Command bodies: JSON lines turned into typed command rows, with failures quarantined.

Clients send JSON bodies whose numbers may arrive as strings ("7"), whose dates are ISO
text and whose skills are one comma-separated string.  Every field is first read as
text, so nothing is lost to a type mismatch, and then converted with ``try_cast`` and
``try_to_date``: under ANSI mode a plain cast would fail the whole job on one bad value.
A line is rejected, with the first reason found, when it is not JSON, lacks a required
field or holds a value that does not convert.  Each body carries ``cmd_id``, the
sender's sequence number, which orders the commands of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions.columns import skill_items


@dataclass(frozen=True)
class Field:
    """A command field: JSON path, output name, kind of value, required or not."""

    path: str
    name: str
    kind: str = "text"  # text, long, int, date, timestamp, bool or list
    required: bool = True


# Command kinds and their fields.  ``register`` and ``login`` nest the account under
# ``user``; the password is accepted as an opaque, already hashed value.
KINDS: dict[str, tuple[Field, ...]] = {
    "register": (
        Field("user.username", "username"),
        Field("user.password", "passw_hash"),
        Field("user.alien", "alien", "bool", required=False),
    ),
    "login": (
        Field("user.username", "username"),
        Field("user.password", "passw_hash"),
    ),
    "report": (
        Field("agent_info_id", "agent_info_id", "long"),
        Field("alien_info_id", "alien_info_id", "long"),
        Field("report_date", "report_date", "date"),
        Field("behavior", "behavior", "int"),
        Field("description", "description", required=False),
    ),
    "alien_form": (
        Field("userid", "user_id", "long"),
        Field("planet_name", "planet_name"),
        Field("visit_purp", "visit_purpose"),
        Field("staytime", "stay_time", "int"),
        Field("comm", "comment", required=False),
        Field("skills", "skills", "list", required=False),
    ),
    "decision": (
        Field("request_id", "request_id", "long"),
        Field("executor_id", "executor_id", "long", required=False),
        Field("filed_at", "filed_at", "timestamp", required=False),
    ),
}


def _body_schema(fields: tuple[Field, ...]) -> T.StructType:
    """All fields as text, nested as their JSON paths say, plus ``cmd_id``."""
    tree: dict = {"cmd_id": None, CORRUPT: None}
    for f in fields:
        node = tree
        parts = f.path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = None

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [T.StructField(k, T.StringType() if v is None else build(v), True) for k, v in node.items()]
        )

    return build(tree)


def _convert(text: Column, kind: str) -> Column:
    trimmed = F.trim(text)
    if kind == "long":
        return trimmed.try_cast("bigint")
    if kind == "int":
        return trimmed.try_cast("int")
    if kind == "date":
        return F.try_to_date(trimmed, "yyyy-MM-dd")
    if kind == "timestamp":
        return F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    if kind == "bool":
        return F.lower(trimmed).try_cast("boolean")
    if kind == "list":
        return skill_items(text)
    return text


# Field that receives a body which is not JSON (Spark's corrupt-record column).
CORRUPT = "_corrupt_record"

# Kinds whose bodies hold a password: their rejected lines are kept without the text.
SECRET_KINDS = ("register", "login")


def parse_commands(lines: DataFrame, kind: str) -> DataFrame:
    """``lines`` (a ``value`` text column) parsed as ``kind`` commands.

    Output: ``cmd_id``, the typed fields, ``reason`` (NULL when the line parsed) and the
    raw ``value`` for rejected lines only, never for kinds that carry a password.
    """
    fields = KINDS[kind]
    body = F.from_json(
        F.col("value"), _body_schema(fields), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )
    parsed = lines.select("value", body.alias("_b"))
    cmd_text = F.col("_b.cmd_id")
    checks: list[tuple[Column, str]] = [
        (F.col("_b").isNull() | F.col("value").isNull() | F.col(f"_b.{CORRUPT}").isNotNull(), "malformed JSON"),
        (cmd_text.isNull(), "missing cmd_id"),
        (F.trim(cmd_text).try_cast("bigint").isNull(), "bad cmd_id"),
    ]
    out = [F.trim(cmd_text).try_cast("bigint").alias("cmd_id")]
    for f in fields:
        raw = F.col(f"_b.{f.path}")
        value = _convert(raw, f.kind)
        if f.required:
            checks.append((raw.isNull() | (F.trim(raw) == ""), f"missing {f.name}"))
        if f.kind not in ("text", "list"):
            checks.append((raw.isNotNull() & value.isNull(), f"bad {f.name}"))
        out.append(value.alias(f.name))
    reason = None
    for test, why in checks:
        reason = F.when(test, F.lit(why)) if reason is None else reason.when(test, F.lit(why))
    keep_text = reason.isNotNull() & F.lit(kind not in SECRET_KINDS)
    return parsed.select(*out, reason.alias("reason"), F.when(keep_text, F.col("value")).alias("value"))


def split_commands(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(commands, rejects): parsed lines and the quarantined ones with their reason."""
    commands = parsed.filter(F.col("reason").isNull()).drop("reason", "value")
    rejects = parsed.filter(F.col("reason").isNotNull()).select("cmd_id", "reason", "value")
    return commands, rejects


def read_commands(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines command files under ``path`` and parse them as ``kind``."""
    return split_commands(parse_commands(spark.read.text(path), kind))

"""Giving unwatched visitors a watcher, so that the work is spread evenly over the agents.

Agents are filled up like vessels to one water level.  The level follows from a histogram of
their loads, the agents' free places below it are numbered from the lowest load up, and the
visitor with number n takes place n.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.columns import within
from casebook.operators.keys import high_water_mark, positions
from casebook.operators.workflows import Db, Outcome, conform
from casebook.schema import ON_EARTH
from casebook.session import stored

#: An agent's places are listed in runs of this many, so that one agent's fit any task.
RUN = 1 << 16


def _runs(first: Column, last: Column) -> Column:
    """The beginnings of runs of places from ``first`` to ``last``."""
    return F.explode(F.sequence(first, last, F.lit(RUN).cast("long")))


def free_places(loads: DataFrame, wanted: int) -> DataFrame:
    """At least ``wanted`` places (agent_info_id, load), where ``load`` is what the agent has
    before the place is taken.  ``loads`` has each agent's present ``load``.

    Taking the lowest places first keeps all agents who get one within one of each other.
    """
    # One row for each distinct load: a window over it stays small however many agents there are.
    below = Window.orderBy("load")
    levels = loads.groupBy("load").agg(F.count(F.lit(1)).alias("n")).select(
        "load", F.sum("n").over(below).alias("agents"), F.sum(F.col("n") * F.col("load")).over(below).alias("held")
    )
    # The highest load up to which all agents below can be filled with the wanted places.
    reached = levels.filter(F.col("load") * F.col("agents") - F.col("held") <= wanted).orderBy(F.desc("load")).first()
    if reached is None:
        return loads.select("agent_info_id", "load").filter("false")
    level = F.lit((wanted + reached.held) // reached.agents).cast("long")
    runs = loads.filter(F.col("load") <= level).select("agent_info_id", _runs(F.col("load"), level).alias("first"))
    return runs.repartition("agent_info_id", "first").select(
        "agent_info_id", F.explode(F.sequence("first", F.least(F.col("first") + RUN - 1, level))).alias("load")
    )


def assign_watchers(db: Db, as_of: dt.date | str) -> Outcome:
    """Assign a living agent record from ``as_of`` on to every visitor record on Earth that no
    living agent watches on that day.

    An agent's load is the number of distinct visitors on Earth that it watches then.  No agent
    given a visitor ends with a load more than one above the smallest.  Results are the new
    assignments (alien_info_id, agent_info_id, start_date); without living agents there are none.
    """
    day = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    agents = db["agent_info"].filter("is_alive").select(F.col("id").alias("agent_info_id")).distinct()
    visitors = (
        db["alien_info"].filter(F.col("alien_status_id") == ON_EARTH).select(F.col("id").alias("alien_info_id")).distinct()
    )
    watches = stored(
        db["agent_alien"]
        .filter(within(day, "start_date", "end_date"))
        .select("agent_info_id", "alien_info_id")
        .distinct()
        .join(agents, "agent_info_id", "left_semi")
        .join(visitors, "alien_info_id", "left_semi"),
        "current-watches",
    )
    held = watches.groupBy("agent_info_id").agg(F.count(F.lit(1)).alias("load"))
    loads = stored(
        agents.join(held, "agent_info_id", "left").select("agent_info_id", F.coalesce("load", F.lit(0)).alias("load")),
        "agent-loads",
    )
    waiting = positions(visitors.join(watches, "alien_info_id", "left_anti"), ["alien_info_id"], "_number")
    places = positions(free_places(loads, waiting.count()), ["load", "agent_info_id"], "_number")
    given = stored(
        waiting.join(places, "_number").select("alien_info_id", "agent_info_id", day.alias("start_date"), "_number"),
        "new-watches",
    )
    last = high_water_mark(db["agent_alien"])
    rows = conform(given.withColumn("id", F.col("_number") + F.lit(last)), "agent_alien")
    return Outcome(given.drop("_number"), appends={"agent_alien": rows})

"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant; or nothing at all. Every conversation gets the
cheapest edits that make it sound. They are a shortest path over a lattice with one node
per place between two turns and per state of the conversation there, and with small whole
numbers as costs. The path is found by auction:

* every node has a price, a lower bound of the cost from there to the end;
* a path grows from its origin along the arc that the prices make cheapest, and draws
  back from a node whose price turns out too low, which then rises;
* origins are taken from the last turn to the first and prices are kept. New prices start
  at the least one of the next turn, and a path ends as soon as it meets an earlier origin,
  whose price is final. So the work grows with the number of turns.

In the end all prices are exact. An arc lies on a cheapest path just if its cost is the
difference of its two prices, so of all cheapest edits the alphabetically first ones are
read off by always taking the first such arc.

Spark orders the turns and finds their faults. Python sees one letter per turn, never a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that doesn't count as text, and the marks that end a sentence.
BLANKS, SENTENCE_ENDS = " \t\n\x0b\x0c\r", (".", "!", "?")
#: States of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Letters of the turns of a conversation: role initial (``x``: any other role), in upper case
#: when the text is cut off, or ``d`` when the turn has to go.
MUST_GO = "d"


@dataclass(frozen=True)
class RepairCosts:
    """What each edit costs; keeping a turn is free. ``truncated`` is added for a cut-off turn that stays."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def _arcs(turns: str, at: int, state: int, costs: RepairCosts) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible before turn ``at``, by name: (initial, cost, next turn, next state)."""
    answer = ASSISTANT if state == USER else USER
    if at < len(turns):
        yield "D", costs.delete, at + 1, state
    yield "I", costs.insert, at, answer
    if at < len(turns) and turns[at] != MUST_GO:
        role = turns[at].lower()
        stays = costs.truncated if turns[at].isupper() else 0
        if role == "s" and state == START:
            yield "K", stays, at + 1, SYSTEM
        if role == ("a" if answer == ASSISTANT else "u"):
            yield "K", stays, at + 1, answer
        yield "R", costs.rerole + stays, at + 1, answer


def cheapest_edits(turns: str, costs: RepairCosts = RepairCosts()) -> tuple[int, list[tuple[str, int, int]]]:
    """Least cost and its alphabetically first edits, as (initial, turn before the edit, state after it)."""
    end = 4 * (len(turns) + 1)
    arcs = [[(label, cost, 4 * i + s) for label, cost, i, s in _arcs(turns, at, state, costs)]
            for at in range(len(turns) + 1) for state in range(4)]
    for state in (START, ASSISTANT):
        arcs[4 * len(turns) + state].insert(0, ("", 0, end))
    prices = [0] * (end + 1)
    for origin in reversed(range(end)):
        if origin % 4 == 3 and origin + 1 < end:
            prices[origin - 3:origin + 1] = [min(prices[origin + 1:origin + 5])] * 4
        path = [origin]
        while (node := path[-1]) <= origin:
            least, onward = min((cost + prices[to], to) for _, cost, to in arcs[node])
            if prices[node] == least:
                path.append(onward)
            else:
                prices[node] = least
                if node != origin:
                    path.pop()
    node, edits = 0, []
    while node != end:
        label, _, onward = next(a for a in arcs[node] if prices[node] == a[1] + prices[a[2]])
        if label:
            edits.append((label, node // 4, onward % 4))
        node = onward
    return prices[0], edits


def _plans(costs: RepairCosts):
    """Cost, initials of the edits, and the resulting turns as number of the old turn and new role, either null."""
    names = {USER: "user", ASSISTANT: "assistant"}

    @F.pandas_udf("cost long, audit string, source array<int>, role array<string>")
    def plans(conversations: pd.Series) -> pd.DataFrame:
        solved = {}
        for turns in conversations.unique():
            cost, edits = cheapest_edits(turns, costs)
            kept = [e for e in edits if e[0] != "D"]
            solved[turns] = (cost, "".join(e[0] for e in edits), [None if e[0] == "I" else e[1] for e in kept],
                             [None if e[0] == "K" else names[e[2]] for e in kept])
        return pd.DataFrame([solved[turns] for turns in conversations], columns=["cost", "audit", "source", "role"])

    return plans


def _faults(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault (blank, duplicate, truncated or null) and letter."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("nth")
    ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~ending.isin(*SENTENCE_ENDS), "truncated"))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    texts = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (texts.withColumn("nth", F.row_number().over(order)).withColumn("fault", fault)
            .withColumn("letter", F.when(F.col("fault") == "truncated", F.upper(letter))
                        .when(F.col("fault").isNotNull(), MUST_GO).otherwise(letter)))


def _illegal(initials: Column) -> Column:
    """Neighbouring turns whose roles can't follow each other."""
    pairs = F.zip_with(F.slice(initials, 1, F.size(initials) - 1), F.slice(initials, 2, F.size(initials) - 1),
                       lambda before, after: F.concat(before, after))
    return F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au")))


def repair_conversations(turns: DataFrame, conversations: DataFrame, costs: RepairCosts = RepairCosts()) -> DataFrame:
    """Make every conversation sound by the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists the
    conv_ids to report, also those without turns. Turns go by ``turn``, nulls first, ties by
    role and text. Null roles and texts are empty; null conv_ids and other columns are
    ignored. A turn that says the same in the same role as an earlier one is a duplicate.

    Returns per conversation the numbers of missing turns (``gaps``), of turns that are
    ``blank``, ``duplicate`` or ``truncated``, and of neighbours in ``illegal`` order; then
    ``cost``, ``audit`` (initials of keep, rerole, delete and insert, in order) and the
    repaired ``turns`` as an array of ``role`` and ``text``. One conversation must fit in memory.
    """
    numbers = F.array_compact("rows.turn")
    row = F.struct("nth", "turn", "role", "text", "letter")
    whole = _faults(turns).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(row)).alias("rows"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    planned = whole.withColumn("plan", _plans(costs)(F.array_join("rows.letter", "")))

    def repaired(source: Column, role: Column) -> Column:
        old = F.get(F.col("rows"), source)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    found = planned.select(
        "conv_id", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)),
                              F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        _illegal(F.transform("rows", lambda r: F.left(r["role"], F.lit(1)))).alias("illegal"),
        F.col("plan.cost").alias("cost"), F.col("plan.audit").alias("audit"),
        F.zip_with("plan.source", "plan.role", repaired).alias("turns"))
    reported = conversations.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return reported.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                           F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("turns", F.array()).alias("turns"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repairs of ``repair_conversations``, with a digest in place of the repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")

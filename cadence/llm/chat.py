"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation may open with a system turn and then alternates between user and
assistant; it may stop with either. Where turns break this, each may be merged into the one
before, take another role, or follow an empty turn put in for the missing role. Dynamic
programming over the states of that automaton finds the cheapest repair.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import trim_ws

#: Roles that may follow each state; the last role is the state.
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
#: Turns that a conversation still needs when it stops in a state.
MISSING = {"start": (), "system": ("user",), "user": (), "assistant": ()}
MERGE, INSERT, RELABEL = 1.0, 1.5, 2.0
Step = tuple[str, str]


def _options(state: str, role: str | None) -> Iterator[tuple[float, str, list[Step]]]:
    """Ways to take one turn in a state: cost, next state, and the actions with their roles."""
    for to in FOLLOWS[state]:
        yield (0.0 if to == role else RELABEL), to, [("keep" if to == role else "relabel", to)]
        for after in FOLLOWS[to]:
            if after == role:
                yield INSERT, after, [("insert", to), ("keep", after)]
    if state != "start":
        yield (MERGE if role == state else MERGE + RELABEL), state, [("merge", state)]


def repair(roles: list[str | None]) -> tuple[float, list[Step]]:
    """The cheapest repair: its cost and the actions in order. Each turn is one action but
    ``insert``, which adds an empty turn. Among equal costs the first found stays."""
    best: dict[str, tuple[float, tuple | None]] = {"start": (0.0, None)}
    for role in roles:
        reached: dict[str, tuple[float, tuple | None]] = {}
        for state, (cost, path) in best.items():
            for more, to, steps in _options(state, role):
                if to not in reached or cost + more < reached[to][0]:
                    reached[to] = cost + more, (path, steps)
        best = reached
    ends = [(cost + INSERT * len(MISSING[state]), (path, [("insert", role) for role in MISSING[state]])) for state, (cost, path) in best.items()]
    cost, path = min(ends, key=lambda end: end[0])
    groups = []
    while path:
        path, steps = path
        groups.append(steps)
    return cost, [step for steps in reversed(groups) for step in steps]


def render(turns: list[tuple[str | None, str | None]]) -> tuple[float, str, int, int, int]:
    """Cost, text and number of merges, relabels and insertions of one conversation. ``<|`` within
    a turn becomes ``<||``, which opens no marker, so no turn can pose as another."""
    cost, steps = repair([role for role, _ in turns])
    texts, out = iter((text or "").replace("<|", "<||") for _, text in turns), []
    for action, role in steps:
        text = "" if action == "insert" else next(texts)
        if action == "merge":
            out[-1][1].append(text)
        else:
            out.append((role, [text]))
    text = "".join(f"<|{role}|>\n" + "\n".join(parts) + "<|end|>\n" for role, parts in out)
    done = [action for action, _ in steps]
    return cost, text, done.count("merge"), done.count("relabel"), done.count("insert")


def _render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [render([(t["role"], t["text"]) for t in turns]) for turns in frame["turns"]]
        done = pd.DataFrame(rows, columns=["cost", "rendered", "merged", "relabelled", "inserted"])
        yield pd.concat([frame[["conv_id"]], frame["turns"].str.len().rename("n_turns"), done], axis=1)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): ``conv_id, n_turns,
    cost, rendered, merged, relabelled, inserted``.

    Turns go by number, then role and text; a null number comes first. Roles are compared in
    lower case without white space around them; others than system, user and assistant,
    null too, are relabelled or merged. A null text is empty. Rows that are repeated are turns
    of their own. Turns without ``conv_id`` belong to no known conversation, so each is one.
    One conversation is one row and has to fit in memory.
    """
    role = F.lower(trim_ws("role"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    keyed = turns.select("conv_id", alone.alias("alone"), F.struct("turn", role.alias("role"), "text").alias("t"))
    chats = keyed.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns int, cost double, rendered string, merged int, relabelled int, inserted int"
    return chats.select("conv_id", "turns").mapInPandas(_render, schema)

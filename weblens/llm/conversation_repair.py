"""Conversation repair: the cheapest edits that turn a damaged conversation into a well-formed one.

A well-formed conversation is empty, or takes turns of user and assistant from
the user to the assistant, after one system message at most.  Edits delete,
insert or keep a message or give it another role.

The edits are found by iterative-deepening A*: a depth-first search tries edits
in the order of their letters and turns back where the cost so far and a lower
bound of the rest exceed the limit; the limit then rises to the least cost that
exceeded it.  States that failed are remembered with the budget they had.  The
first path that reaches the end is the cheapest and, among equals, the first in
letter order.
"""

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters and costs of the edits, in the order in which they are tried.
EDITS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: Extra cost of a message that stays although it breaks off.
BROKEN_OFF = 3
ROLES = {"u": "user", "a": "assistant"}
#: Roles that may follow nothing, a system message, a user and an assistant; the last one can be made up.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What a well-formed conversation ends with.
ENDS = ("", "a")
#: Marks of messages that must go, that break off, and that are sound.
GONE, BREAKS_OFF, SOUND = "x", "t", "-"

_SPACES = " \t\n\x0b\x0c\r"


def least_costs(roles: str, marks: str) -> list[int]:
    """For every message, a cost that it and all after it take at least.

    Messages that must go, break off or have an unknown role have a cost of their
    own.  Two neighbours of one role need an edit more; pairs that don't overlap
    add up.
    """
    costs, own = [0] * (len(roles) + 1), [0] * len(roles)
    following = None
    for i in reversed(range(len(roles))):
        if marks[i] == GONE:
            costs[i] = costs[i + 1] + EDITS["D"]
            continue
        broken, known = marks[i] == BREAKS_OFF, roles[i] in "sua"
        own[i] = BROKEN_OFF * broken if known else EDITS["D"] if broken else EDITS["R"]
        costs[i] = costs[i + 1] + own[i]
        if known and following is not None and roles[following] == roles[i]:
            # Deleting a broken message mends the pair too.
            apart = EDITS["D"] - BROKEN_OFF if broken or marks[following] == BREAKS_OFF else EDITS["I"]
            between = EDITS["D"] * (following - i - 1)
            costs[i] = max(costs[i], own[i] + between + own[following] + apart + costs[following + 1])
        following = i
    return costs


@lru_cache(maxsize=10_000)
def cheapest_edits(roles: str, marks: str) -> tuple[int, str]:
    """Cost and letters of the best edits, given the initial of each message's role and its mark."""
    rest = least_costs(roles, marks)
    limit = rest[0]
    while True:
        failed: dict[tuple[int, str], int] = {}
        above: list[int] = []
        path: list[str] = []
        # Next message, role before it, cost so far, length of the path before the last letter, last letter.
        waiting = [(0, "", 0, 0, "")]
        while waiting:
            i, before, cost, depth, letter = waiting.pop()
            if cost + rest[i] > limit:
                above = [min([*above, cost + rest[i]])]
                continue
            path[depth:] = [letter]
            if i == len(roles) and before in ENDS:
                return cost, "".join(path)
            if failed.get((i, before), -1) >= limit - cost:
                continue
            failed[i, before] = limit - cost  # unless the search ends below this state, it fails
            made_up = NEXT[before][-1]
            edits = [(i, made_up, cost + EDITS["I"], "I")]
            if i < len(roles):
                edits.insert(0, (i + 1, before, cost + EDITS["D"], "D"))
                if marks[i] != GONE:
                    staying = cost + BROKEN_OFF * (marks[i] == BREAKS_OFF)
                    if roles[i] in NEXT[before]:
                        edits.append((i + 1, roles[i], staying + EDITS["K"], "K"))
                    edits.append((i + 1, made_up, staying + EDITS["R"], "R"))
            waiting += [(at, role, total, depth + 1, name) for at, role, total, name in reversed(edits)]
        limit = above[0]


def marked(messages: list[tuple[str, str]]) -> list[str]:
    """First fault of every message: 'blank', 'duplicate', 'truncated' or none."""
    seen, found = set(), []
    for message in messages:
        text = message[1].strip(_SPACES)
        found.append("blank" if not text else "duplicate" if message in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(message)
    return found


def edited(messages: list[tuple[str, str]], letters: str) -> list[dict[str, str]]:
    """The messages after the edits."""
    before, rest, found = "", iter(messages), []
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        before = role[0] if letter == "K" else NEXT[before][-1]
        found.append({"role": role if letter == "K" else ROLES[before], "text": text})
    return found


def repair(turns: list[int | None], messages: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired messages of one conversation."""
    faults = marked(messages)
    initials = "".join(role[:1] or " " for role, _ in messages)
    cost, audit = cheapest_edits(initials, "".join({"": SOUND, "truncated": BREAKS_OFF}.get(f, GONE) for f in faults))
    known = {t for t in turns if t is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": edited(messages, audit),
    }


def repair_conversations(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the messages after them.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the messages with that as their first fault, ``illegal`` the
    neighbours whose roles don't follow one another.  ``audit`` has a letter for
    every edit (Delete, Insert, Keep, Rerole), ``cost`` their cost and
    ``repaired`` the resulting messages.

    Messages are taken by turn, those without one first, equal ones by role and
    text.  NULL roles and texts count as empty.  Rows without ``conv_id`` belong to
    no conversation and are left out.  Repeated rows are duplicates.  An empty
    table gives an empty one.  A task holds one conversation at a time.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come in order, so a conversation is complete when the next one begins."""
        current, turns, said = None, [], []
        for batch in batches:
            found = []
            for key, number, *message in zip(batch["conv_id"], batch["turn"].astype(object), batch["role"], batch["text"], strict=True):
                if key != current:
                    if said:
                        found.append({"conv_id": current, **repair(turns, said)})
                    current, turns, said = key, [], []
                turns.append(None if pd.isna(number) else int(number))
                said.append(tuple(message))
            if found:
                yield pd.DataFrame(found)
        if said:
            yield pd.DataFrame([{"conv_id": current, **repair(turns, said)}])

    rows = messages.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInPandas(of_batches, f"conv_id long, {counts}, audit string, repaired array<struct<role: string, text: string>>")
    )

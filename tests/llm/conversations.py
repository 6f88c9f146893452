"""Reference implementation of conversation repair: brute force, with dynamic programming for long conversations."""

import hashlib
import re
from itertools import pairwise

WELL_FORMED = re.compile(r"(s?(ua)+)?")
WELL_FORMED_PREFIX = re.compile(r"s?(ua)*u?")


def find_faults(rows):
    """Yield the first fault of each ordered ``(turn, role, text)`` row, or an empty string if it has none."""
    seen = set()
    for _, role, text in rows:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" * (last_char not in ".!?")
            )
        )
        seen.add((role, text))


def candidate_edits(row, fault):
    """Yield each possible edit of a row as a tuple of cost, audit code and resulting turns."""
    _, role, text = row
    yield 4, "D", ()
    if fault in ("", "truncated"):
        yield 3 * bool(fault), "K", ((role, text),)
        yield from (
            (3 + 3 * bool(fault), "R", ((new_role, text),))
            for new_role in ("user", "assistant")
        )


def role_initials(turns):
    return "".join((role or "?")[0] for role, _ in turns)


def min_cost_repair(rows, merge):
    """Return the minimum-cost ``(cost, audit, turns)``. ``merge`` keeps only the best partial repair per last role."""

    def extend_repairs(repairs, edits):
        candidates = [
            (c + cost, a + code, t + turns)
            for c, a, t in repairs
            for cost, code, turns in edits
        ]
        valid = [
            repair
            for repair in candidates
            if WELL_FORMED_PREFIX.fullmatch(role_initials(repair[2]))
        ]
        return (
            {
                role_initials(repair[2][-1:]): repair for repair in sorted(valid)[::-1]
            }.values()
            if merge
            else set(valid)
        )

    insertions = [
        (0, "", ()),
        *((3, "I", ((role, ""),)) for role in ("user", "assistant")),
    ]
    repairs = extend_repairs(extend_repairs([(0, "", ())], insertions), insertions)
    for row, fault in zip(rows, find_faults(rows), strict=True):
        repairs = extend_repairs(
            extend_repairs(
                extend_repairs(repairs, list(candidate_edits(row, fault))), insertions
            ),
            insertions,
        )
    return min(
        repair for repair in repairs if WELL_FORMED.fullmatch(role_initials(repair[2]))
    )


def reference_digest(conv_id, rows):
    """Return the expected ``compute_repair_digests`` row for one conversation's unordered rows."""
    filled_rows = [(turn, role, text or "") for turn, role, text in rows]
    rows = sorted(
        filled_rows, key=lambda row: [(value is not None, value) for value in row]
    )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = list(find_faults(rows))
    role_transitions = map("".join, pairwise(role_initials(row[1:] for row in rows)))
    cost, audit, turns = min_cost_repair(rows, merge=len(rows) > 4)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in role_transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )

"""Find the minimum-cost repair of a run of turns within a task, using Knuth's (1977) lightest derivation algorithm.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant pairs.
The item ``[n, state]`` means that the first n units can be repaired to reach that grammar state. Each
deduction is a hyperedge from such an item and a ``Span`` that starts in its state::

    [n, p]   span of unit n from p to q          [n, p]   insertion from p to q
    -----------------------------------          ------------------------------
                [n + 1, q]                                   [n, q]

A weight is a (cost, audit) pair, compared lexicographically. A deduction sums the costs and concatenates the audits,
so weights never decrease. It also preserves the order of two derivations of the same item, since at equal cost
neither audit can be a prefix of the other. An item is therefore final once it is popped from the priority queue.
"""

from collections.abc import Collection, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

START, BRIEFED, ASKED, ANSWERED, DONE = range(5)
OPEN_STATES = (START, BRIEFED, ASKED, ANSWERED)
# The grammar's transition table: (current state, role initial) -> next state.
TRANSITIONS = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
}
EXPECTED_ROLES = {START: "user", BRIEFED: "user", ASKED: "assistant", ANSWERED: "user"}

# A turn is encoded as its role's initial (uppercase if truncated) or as one of the special symbols below.
ROLE_CODES = ("s", "u", "a")
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"
KEEP, REROLE, DELETE, INSERT = "KRDI"


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for a ``truncated`` turn that isn't deleted. Keeping a turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Span(NamedTuple):
    """A candidate repair for one unit (a turn or a run of turns)."""

    audit: str
    cost: int
    entry: int
    exit: int


def find_min_cost_derivations(
    units: Sequence[Sequence[Span]],
    entry: int,
    goals: Collection[int],
    insertions: Sequence[Span] = (),
) -> Iterator[Span]:
    """Yield the minimum-cost derivation over all units from ``entry`` to each reachable state in ``goals``."""
    heap = [(0, "", 0, entry)]
    visited = set()
    remaining_goals = set(goals)
    while heap and remaining_goals:
        cost, audit, position, state = heappop(heap)
        if (position, state) in visited:
            continue
        visited.add((position, state))
        if position < len(units):
            for spans, next_position in (
                (units[position], position + 1),
                (insertions, position),
            ):
                for span in spans:
                    if (
                        span.entry == state
                        and (next_position, span.exit) not in visited
                    ):
                        heappush(
                            heap,
                            (
                                cost + span.cost,
                                audit + span.audit,
                                next_position,
                                span.exit,
                            ),
                        )
        elif state in remaining_goals:
            remaining_goals.remove(state)
            yield Span(audit, cost, entry, state)


def repair(symbols: str, entry: int, goal: int, costs: EditCosts) -> dict:
    """Return the ``cost``, ``audit`` and ``plan`` of the best repair between two states.

    The plan lists each output turn's ``source`` index (None if inserted) and new ``role`` (None if kept as is).
    """
    (best,) = _derive_turn_repairs(symbols, entry, [goal], costs)
    plan, state, source_index = [], entry, 0
    for edit in best.audit:
        if edit != DELETE:
            role = None if edit == KEEP else EXPECTED_ROLES[state]
            plan.append(
                {"source": None if edit == INSERT else source_index, "role": role}
            )
            state = TRANSITIONS[state, (role or symbols[source_index].lower())[0]]
        source_index += edit != INSERT
    return {"cost": best.cost, "audit": best.audit, "plan": plan}


def compute_turn_spans(symbols: str, costs: EditCosts) -> list[Span]:
    """Return the turns' best repair between each pair of states, which is all that merging with other runs needs."""
    return _rank_encode_audits(
        span
        for entry in OPEN_STATES
        for span in _derive_turn_repairs(symbols, entry, range(DONE + 1), costs)
    )


def merge_run_spans(runs: Sequence[Sequence[Span]]) -> list[Span]:
    """Merge the spans of consecutive runs of turns into the best repair between each pair of states."""
    return _rank_encode_audits(
        span
        for entry in OPEN_STATES
        for span in find_min_cost_derivations(runs, entry, range(DONE + 1))
    )


def select_optimal_spans(
    runs: Sequence[Sequence[Span]], entry: int, goal: int
) -> list[Span]:
    """Return the span used for each run in the minimum-cost derivation between two states."""
    (best,) = find_min_cost_derivations(runs, entry, [goal])
    return [
        spans[ord(letter) - ord("A")]
        for spans, letter in zip(runs, best.audit, strict=True)
    ]


def _rank_encode_audits(spans: Iterator[Span]) -> list[Span]:
    """Replace each audit with one order-preserving letter, so span size doesn't grow with the number of turns.

    Turns are only inserted before a unit, so no audit is a prefix of another from the same state.
    """
    return [
        span._replace(audit=chr(ord("A") + rank))
        for rank, span in enumerate(sorted(spans))
    ]


def _derive_turn_repairs(
    symbols: str, entry: int, goals: Collection[int], costs: EditCosts
) -> Iterator[Span]:
    edits = {symbol: _get_candidate_edits(symbol, costs) for symbol in set(symbols)}
    return find_min_cost_derivations(
        [edits[symbol] for symbol in symbols],
        entry,
        goals,
        _get_expected_role_edits(INSERT, costs.insert),
    )


def _get_candidate_edits(symbol: str, costs: EditCosts) -> list[Span]:
    if symbol == END:
        return [Span("", 0, state, DONE) for state in (START, ANSWERED)]
    deletions = [Span(DELETE, costs.delete, state, state) for state in OPEN_STATES]
    if symbol == UNUSABLE:
        return deletions
    penalty = costs.truncated * symbol.isupper()
    keep_edits = [
        Span(KEEP, penalty, state, next_state)
        for (state, initial), next_state in TRANSITIONS.items()
        if initial == symbol.lower()
    ]
    return (
        deletions
        + keep_edits
        + _get_expected_role_edits(REROLE, costs.rerole + penalty)
    )


def _get_expected_role_edits(edit: str, cost: int) -> list[Span]:
    return [
        Span(edit, cost, state, TRANSITIONS[state, role[0]])
        for state, role in EXPECTED_ROLES.items()
    ]

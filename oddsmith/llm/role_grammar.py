"""Minimum-cost repair of a role sequence into a valid dialogue, using generalised LR parsing (Tomita, 1985).

The parser explores every action in the grammar's LR(0) table, plus three weighted repair actions:
deleting a turn, shifting it with a different role, and inserting a missing role. The resulting stacks
share prefixes in a graph-structured stack. Stacks with the same top state are merged, keeping the
lowest cost and breaking ties by action sequence. The grammar is left-linear, so the top state determines
the states below it. Merging therefore loses no repair, and there are never more stacks than states.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# A dialogue is empty, or an optional system turn and then one or more exchanges. Terminals are the roles' initials.
GRAMMAR = (
    ("Dialogue", ()),
    ("Dialogue", ("Exchanges",)),
    ("Opening", ()),
    ("Opening", ("s",)),
    ("Exchanges", ("Opening", "u", "a")),
    ("Exchanges", ("Exchanges", "u", "a")),
)
# Roles that an edit can assign to a turn.
ROLE_NAMES = {"u": "user", "a": "assistant"}

DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"


class EditCosts(NamedTuple):
    """The positive cost of each edit, and the penalty for keeping a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """An action on the turn at ``position`` (None for insertions), and the ``role`` it assigns, if any."""

    action: str
    position: int | None = None
    role: str | None = None


class _ParserState(NamedTuple):
    """A row of the LR table: the transition for each symbol, and the head and length of each completed rule."""

    after: dict[str, int]
    reductions: list[tuple[str, int]]


class _Stack(NamedTuple):
    state: int
    below: "_Stack | None" = None


class _Top(NamedTuple):
    """A candidate stack and its edit history, ``trail``: a linked list of pairs shared with other candidates.

    Action sequences are compared by their ``rank`` after the previous turn, then by the ``recent``
    actions since. This gives lexicographic order in constant time, regardless of sequence length.
    """

    cost: int
    rank: int
    recent: str
    stack: _Stack
    trail: tuple = ()

    def then(self, edit: Edit, edit_cost: int, next_state: int | None = None) -> "_Top":
        stack = self.stack if next_state is None else _Stack(next_state, self.stack)
        return _Top(
            self.cost + edit_cost,
            self.rank,
            self.recent + edit.action,
            stack,
            (self.trail, edit),
        )


def _build_lr_table() -> list[_ParserState]:
    """Build the LR(0) table for :data:`GRAMMAR`. Each state is a set of items: rules with a dot position."""

    def closure(items: set[tuple]) -> set[tuple]:
        next_symbols = {body[dot] for _, body, dot in items if dot < len(body)}
        predicted = {(head, body, 0) for head, body in GRAMMAR if head in next_symbols}
        return items if predicted <= items else closure(items | predicted)

    states = [closure({("", ("Dialogue",), 0)})]
    table = []
    for items in states:
        transitions = {}
        for symbol in sorted({body[dot] for _, body, dot in items if dot < len(body)}):
            next_items = closure(
                {
                    (head, body, dot + 1)
                    for head, body, dot in items
                    if body[dot:][:1] == (symbol,)
                }
            )
            if next_items not in states:
                states.append(next_items)
            transitions[symbol] = states.index(next_items)
        table.append(
            _ParserState(
                transitions,
                [
                    (head, dot)
                    for head, body, dot in sorted(items)
                    if head and dot == len(body)
                ],
            )
        )
    return table


_LR_TABLE = _build_lr_table()


def find_min_cost_repair(
    initials: str, faults: str, costs: EditCosts = EditCosts()
) -> tuple[int, list[Edit]]:
    """Return the minimum repair cost and its edits, given one role initial and one fault code per turn.

    Blank and duplicate turns are always deleted. Ties in cost are broken by the lexicographic order
    of the action sequences.
    """
    tops = _settled([_Top(0, 0, "", _Stack(0))], costs)
    for position, (initial, fault) in enumerate(zip(initials, faults, strict=True), 1):
        next_tops: dict[int, _Top] = {}
        for top in tops.values():
            for candidate in _expand_stack(top, position, initial, fault, costs):
                _merge_stack(next_tops, candidate)
        sort_keys = sorted({(top.rank, top.recent) for top in next_tops.values()})
        ranked = (
            top._replace(rank=sort_keys.index((top.rank, top.recent)), recent="")
            for top in next_tops.values()
        )
        tops = _settled(ranked, costs)
    accepted = tops[_LR_TABLE[0].after["Dialogue"]]
    edits, history = [], accepted.trail
    while history:
        history, edit = history
        edits.append(edit)
    return accepted.cost, edits[::-1]


def _expand_stack(
    top: _Top, position: int, initial: str, fault: str, costs: EditCosts
) -> Iterator[_Top]:
    """Yield every candidate stack reachable by consuming one turn."""
    yield top.then(Edit(DELETE, position), costs.delete)
    if fault in (BLANK, DUPLICATE):
        return
    penalty = costs.truncated * (fault == TRUNCATED)
    for symbol, next_state in _LR_TABLE[top.stack.state].after.items():
        if symbol == initial:
            yield top.then(Edit(KEEP, position), penalty, next_state)
        elif symbol in ROLE_NAMES:
            yield top.then(
                Edit(REROLE, position, ROLE_NAMES[symbol]),
                costs.rerole + penalty,
                next_state,
            )


def _settled(tops: Iterable[_Top], costs: EditCosts) -> dict[int, _Top]:
    """Return the best stack for each state reachable by reductions and insertions, without consuming a turn."""
    best_by_state = {}
    pending = sorted(tops, key=lambda top: top.cost)
    for top in pending:
        if not _merge_stack(best_by_state, top):
            continue
        transitions, reductions = _LR_TABLE[top.stack.state]
        for head, length in reductions:
            base = top.stack
            for _ in range(length):
                base = base.below
            pending.append(
                top._replace(stack=_Stack(_LR_TABLE[base.state].after[head], base))
            )
        for symbol, role in ROLE_NAMES.items():
            if symbol in transitions:
                pending.append(
                    top.then(Edit(INSERT, role=role), costs.insert, transitions[symbol])
                )
    return best_by_state


def _merge_stack(tops: dict[int, _Top], candidate: _Top) -> bool:
    """Store ``candidate`` if it is the best for its state by cost, then action sequence. Return whether it was stored."""
    existing = tops.get(candidate.stack.state)
    is_better = existing is None or (
        candidate.cost,
        candidate.rank,
        candidate.recent,
    ) < (existing.cost, existing.rank, existing.recent)
    if is_better:
        tops[candidate.stack.state] = candidate
    return is_better

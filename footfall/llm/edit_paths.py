"""Find the minimum-cost edits that produce a valid dialogue, using a shortest-path search with big-integer weights.

A valid dialogue is either empty, or an optional system turn followed by user-assistant pairs. A path's *audit*
string has one letter per edit: Delete, Insert, Keep or Rerole. Its weight is packed into a single integer. The low
octal digits encode the audit string, left-aligned and zero-padded to a fixed width, and the high digits hold the
cost. The smallest weight is therefore the minimum-cost path, with ties broken by audit string in ASCII order.

Turns are encoded in `marks` with one marker each: `s`, `u`, `a` or `o` for a system, user, assistant or other role
(uppercase if the text is truncated), or `-` for a turn that must be deleted. `$` follows the last turn.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

DOOMED, END = "-", "$"
# Dialogue states by most recent turn: none, system, user or assistant.
EMPTY, PRIMED, ASKED, ANSWERED = STATES = range(4)

_TRANSITIONS = {
    (EMPTY, "s"): PRIMED,
    (EMPTY, "u"): ASKED,
    (PRIMED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# Role assigned by an Insert or Rerole edit in each state.
_EXPECTED_ROLE = {EMPTY: "user", PRIMED: "user", ASKED: "assistant", ANSWERED: "user"}
_EDIT_CODES = "DIKR"
_DIGIT_BITS = 3
_DIGIT_TO_EDIT_CODE = str.maketrans("1234", _EDIT_CODES, "0")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for a `truncated` turn that is not deleted. Keeping a turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if (
            min(self.rerole, self.delete, self.truncated + 1) < 1
            or self.delete > 2 * self.insert
        ):
            # Otherwise two consecutive insertions could be optimal, which the search does not support.
            raise ValueError(
                "edits must cost at least 1, truncation at least 0, and a deletion at most two insertions"
            )


class EditPaths:
    """Shortest edit paths through `marks` from the `entry` state, with their `weights` keyed by exit state.

    The exit state after `END` is always `EMPTY`. Two equal-cost paths to the same turn and state differ in some
    edit before either ends, so later edits cannot change their order and one minimum per node is enough.
    """

    def __init__(self, marks: str, entry: int, costs: EditCosts):
        self._marks, self._entry = marks, entry
        self._audit_bits = 2 * len(marks) * _DIGIT_BITS
        self.weights = {entry: 0}
        for mark in marks:
            insertions = [
                (_next_expected_state(state), self._then(weight, "I", costs.insert))
                for state, weight in self.weights.items()
            ]
            frontier = _min_weight_by_state([*self.weights.items(), *insertions])
            self.weights = _min_weight_by_state(
                step
                for node in frontier.items()
                for step in self._steps(*node, mark, costs)
            )

    def cost(self, exit_state: int) -> int:
        """Return the cost of the best path to `exit_state`, stored in the high digits of its weight."""
        return self.weights[exit_state] >> self._audit_bits

    def audit(self, exit_state: int) -> str:
        """Decode the audit string of the best path to `exit_state` from the low digits of its weight."""
        return f"{self.weights[exit_state] & (1 << self._audit_bits) - 1:o}".translate(
            _DIGIT_TO_EDIT_CODE
        )

    def turns(self, exit_state: int) -> list[tuple[int | None, str | None]]:
        """Return each repaired turn's index in `marks` (None if inserted) and new role (None if kept)."""
        state, source_index, turns = self._entry, 0, []
        for edit_code in self.audit(exit_state):
            if edit_code == "K":
                turns.append((source_index, None))
                state = _TRANSITIONS[state, self._marks[source_index].lower()]
            elif edit_code != "D":
                turns.append(
                    (source_index if edit_code == "R" else None, _EXPECTED_ROLE[state])
                )
                state = _next_expected_state(state)
            source_index += edit_code != "I"
        return turns

    def short_weights(self) -> list[int | None]:
        """Return compact weights by state, replacing each audit string with its one-digit rank to preserve order."""
        states_by_audit = sorted(self.weights, key=self.audit)
        weights = {
            state: self.cost(state) << _DIGIT_BITS | rank
            for rank, state in enumerate(states_by_audit)
        }
        return [weights.get(state) for state in STATES]

    def _steps(
        self, state: int, weight: int, mark: str, costs: EditCosts
    ) -> Iterator[tuple[int, int]]:
        if mark == END:
            if state in (EMPTY, ANSWERED):
                yield EMPTY, weight
            return
        yield state, self._then(weight, "D", costs.delete)
        if mark != DOOMED:
            penalty = costs.truncated if mark.isupper() else 0
            yield _next_expected_state(state), self._then(
                weight, "R", costs.rerole + penalty
            )
            if (state, mark.lower()) in _TRANSITIONS:
                yield _TRANSITIONS[state, mark.lower()], self._then(
                    weight, "K", penalty
                )

    def _then(self, weight: int, edit_code: str, cost: int) -> int:
        """Append an edit by adding its cost to the high digits and writing its code into the first padding digit."""
        with_sentinel = weight | 1 << self._audit_bits
        padding_digits = (
            (with_sentinel & -with_sentinel).bit_length() - 1
        ) // _DIGIT_BITS
        return (
            weight
            + (cost << self._audit_bits)
            + (_EDIT_CODES.index(edit_code) + 1 << (padding_digits - 1) * _DIGIT_BITS)
        )


def find_boundary_states(
    segment_weights: Iterable[Sequence[Sequence[int | None]]],
) -> list[int]:
    """Return each segment's entry state on the optimal path, followed by the final exit state.

    `segment_weights` holds the `short_weights` for every entry state, ordered from the last segment to the first.
    Paths that exit a segment in different states already differ within it, so only the cost of later segments
    matters, which keeps the integers small.
    """
    remaining_costs, exit_states = dict.fromkeys(STATES, 0), bytearray()
    for weight_matrix in segment_weights:
        best_exits = [
            min(
                (weight + remaining_costs[state], state)
                for state, weight in enumerate(weights)
                if weight is not None
            )
            for weights in weight_matrix
        ]
        remaining_costs = {
            entry: weight >> _DIGIT_BITS << _DIGIT_BITS
            for entry, (weight, _) in enumerate(best_exits)
        }
        exit_states.extend(state for _, state in best_exits)
    states = [EMPTY]
    for offset in reversed(range(0, len(exit_states), len(STATES))):
        states.append(exit_states[offset + states[-1]])
    return states


def _next_expected_state(state: int) -> int:
    return _TRANSITIONS[state, _EXPECTED_ROLE[state][0]]


def _min_weight_by_state(candidates: Iterable[tuple[int, int]]) -> dict[int, int]:
    weights: dict[int, int] = {}
    for state, weight in candidates:
        weights[state] = min(weight, weights.get(state, weight))
    return weights

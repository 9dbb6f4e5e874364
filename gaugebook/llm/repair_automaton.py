"""Find minimum-cost edits that make a conversation's roles match (system? (user assistant)+)?.

The optimal edits depend only on a conversation's signature, which has one symbol per turn.
Signatures are merged by common suffix into an acyclic word graph with one node per distinct suffix.
For every grammar state, a node stores the cost of repairing its suffix and the first edit of that
repair. The rest of the edit script (the audit) is read from the node and state that edit leads to.
"""

from functools import cache
from os.path import commonprefix
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"

# A turn's symbol is the first letter of its role, in upper case if the turn is truncated.
SYSTEM, USER, ASSISTANT, OTHER = "suao"

# Blank and duplicate turns are deleted regardless of role, so they share a symbol and graph nodes.
UNUSABLE = "x"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_ACCEPTING_STATES = _START, _AFTER_ASSISTANT
_ROLE_TRANSITIONS = {
    (_START, SYSTEM): _AFTER_SYSTEM,
    (_START, USER): _AFTER_USER,
    (_AFTER_SYSTEM, USER): _AFTER_USER,
    (_AFTER_USER, ASSISTANT): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, USER): _AFTER_USER,
}

# Each state allows only one of user and assistant, which determines the role for INSERT and REROLE.
_EXPECTED_ROLE_TRANSITIONS = {
    state: next_state
    for (state, role), next_state in _ROLE_TRANSITIONS.items()
    if role != SYSTEM
}

_STOP = "."


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for retaining a truncated turn. KEEP itself is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class RepairPlan(NamedTuple):
    """A repair's total cost and its edit script, `audit`, which has one letter per edit."""

    cost: int
    audit: str


class _Node(NamedTuple):
    """The first edit and the cost-to-go for each state, with costs relative to the start state.

    `rise` is the cost that this node's turn adds from the start state. Any state is within a few
    edits of any other, so these values are small and most nodes share them with another node.
    """

    first_edits: str
    costs_to_go: tuple[int, ...]
    rise: int


class RepairAutomaton:
    """Computes repair plans, ideally for signatures sorted by their reversed strings.

    In that order, a node that is not on the current path is never needed again (Daciuk et al.,
    2000), so each node is computed once and only one path is kept in memory. Any other order gives
    the same plans with less reuse. Ties between equal-cost edit scripts are broken by ASCII order.
    """

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )
        self._costs = costs
        self._node_before = cache(self._weigh_edits)
        self._path = ""
        self._nodes = [
            self._weigh_inserts({state: (0, _STOP) for state in _ACCEPTING_STATES})
        ]
        self.nodes_built = 1

    def plan(self, signature: str) -> RepairPlan:
        """Return the minimum-cost repair for any conversation with this signature."""
        path, nodes = signature[::-1], self._nodes
        shared_length = len(commonprefix([path, self._path]))
        del nodes[shared_length + 1 :]
        for symbol in path[shared_length:]:
            nodes.append(self._node_before(symbol, nodes[-1].costs_to_go))
        self._path = path
        self.nodes_built += len(path) - shared_length
        return RepairPlan(sum(node.rise for node in nodes), self._audit())

    def _weigh_edits(self, symbol: str, next_costs: tuple[int, ...]) -> _Node:
        """Build the node for a turn, given the costs-to-go of the following turn."""
        costs, best = self._costs, {}
        penalty = costs.truncated * symbol.isupper()
        for state in _STATES:
            options = [(costs.delete + next_costs[state], DELETE)]
            if symbol != UNUSABLE:
                options.append(
                    (
                        costs.rerole
                        + penalty
                        + next_costs[_EXPECTED_ROLE_TRANSITIONS[state]],
                        REROLE,
                    )
                )
            if (
                next_state := _ROLE_TRANSITIONS.get((state, symbol.lower()))
            ) is not None:
                options.append((penalty + next_costs[next_state], KEEP))
            # Each option starts with a different letter, which breaks ties between whole scripts.
            best[state] = min(options)
        return self._weigh_inserts(best)

    def _weigh_inserts(self, best: dict[int, tuple[int, str]]) -> _Node:
        """Finalize a node by considering inserts, which change state without consuming a turn."""
        for state in (_AFTER_USER, _AFTER_ASSISTANT, _AFTER_SYSTEM, _START):
            insert_option = (
                self._costs.insert + best[_EXPECTED_ROLE_TRANSITIONS[state]][0],
                INSERT,
            )
            best[state] = min(best.get(state, insert_option), insert_option)
        costs, edits = zip(*(best[state] for state in _STATES))
        return _Node(
            "".join(edits), tuple(cost - costs[_START] for cost in costs), costs[_START]
        )

    def _audit(self) -> str:
        """Trace the edit script along the current path. A node's index is its suffix length."""
        node_index = len(self._path)
        state = _START
        edits = []
        while (edit := self._nodes[node_index].first_edits[state]) != _STOP:
            edits.append(edit)
            if edit == KEEP:
                state = _ROLE_TRANSITIONS[state, self._path[node_index - 1].lower()]
            elif edit != DELETE:
                state = _EXPECTED_ROLE_TRANSITIONS[state]
            if edit != INSERT:
                node_index -= 1
        return "".join(edits)

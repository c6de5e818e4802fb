"""Minimum-cost edits that make conversation turns alternate, vectorised over many segments.

A well-formed conversation is an optional system turn followed by user/assistant pairs. This is
modelled as an automaton with two start states, in which each state expects one role. A node of the
edit graph is a (rows consumed, state) pair. Dynamic programming computes each node's cost-to-go.
Arcs that achieve that cost are *optimal*, and ``LexicographicMinPaths`` ranks the edit scripts
along them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np

from claimroles.errors import SettingError
from claimroles.llm.least_paths import LexicographicMinPaths

ROLES = ("system", "user", "assistant")
EDITS = DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# A row's kind is its role's index in ROLES (or OTHER_ROLE), plus TRUNCATED or UNUSABLE if faulty.
OTHER_ROLE, TRUNCATED, UNUSABLE = 3, 4, 8
_END, _PAUSE = 12, 13

_STATES = _SYSTEM, _FIRST_USER, _ASSISTANT, _USER = range(4)
_START_STATES = (_SYSTEM, _USER)
_EXPECTED_ROLE = np.array([0, 1, 2, 1])
_NEXT_STATE = np.array([_FIRST_USER, _ASSISTANT, _USER, _ASSISTANT])
# Sentinel state marking the start or end of a conversation.
FREE_STATE = len(_STATES)
# The next state for each (state, edit) pair, and whether each edit consumes a row.
_STATE_AFTER = np.array(
    [[s if e == DELETE else _NEXT_STATE[s] for e in EDITS] for s in _STATES]
)
_ADVANCES = np.array(EDITS) != INSERT


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. ``KEEP`` costs zero."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.delete, self.insert, self.rerole) < 1 or self.truncated < 0:
            raise SettingError(
                "every edit must cost something, and no cost may be negative"
            )

    def of_arcs(self) -> np.ndarray:
        """Return arc costs indexed by row kind, state and edit; infinite for disallowed edits."""
        kind = np.arange(_PAUSE + 1)[:, None]
        expected_role = _EXPECTED_ROLE[None, :]
        retain_cost = np.select(
            [kind < TRUNCATED, kind < UNUSABLE], [0, self.truncated], np.inf
        )
        system_role_penalty = np.where(
            expected_role == ROLES.index("system"), np.inf, 0
        )
        costs_by_edit = {
            DELETE: np.where(kind < _END, self.delete, np.inf),
            INSERT: np.where(kind < _PAUSE, self.insert, np.inf) + system_role_penalty,
            KEEP: np.where(kind % TRUNCATED == expected_role, retain_cost, np.inf),
            REROLE: self.rerole + retain_cost + system_role_penalty,
        }
        return np.stack(np.broadcast_arrays(*map(costs_by_edit.get, EDITS)), axis=2)


class EditGraph:
    """Edit graphs for a batch of segments, given as concatenated row ``kinds`` and ``offsets``.

    Each segment must end in the state given by ``exit_states``. ``FREE_STATE`` means it must end
    as a complete conversation.
    """

    def __init__(
        self,
        kinds: np.ndarray,
        offsets: np.ndarray,
        exit_states: np.ndarray,
        costs: EditCosts,
    ):
        self._firsts = offsets[:-1] + np.arange(len(exit_states))
        layers = np.insert(
            kinds,
            offsets[1:],
            np.where(exit_states == FREE_STATE, _END, _PAUSE + exit_states),
        )
        arc_costs = costs.of_arcs()[np.minimum(layers, _PAUSE)]
        next_nodes = (
            FREE_STATE * (np.arange(len(arc_costs))[:, None, None] + _ADVANCES)
            + _STATE_AFTER
        )
        cost_to_go = _costs_to_go(_build_transition_costs(costs).take(layers, axis=2))[
            :FREE_STATE
        ].T.copy()

        node_costs = cost_to_go[:-1, :, None]
        is_optimal = np.isfinite(node_costs) & (
            arc_costs + cost_to_go.take(next_nodes) == node_costs
        )
        self._paths = LexicographicMinPaths(
            is_optimal.reshape(-1, len(EDITS)), next_nodes.reshape(-1, len(EDITS))
        )
        self.costs = cost_to_go[self._firsts]
        """Minimum edit cost for each segment and entry state."""
        self.ranks = self._paths.ranks.reshape(-1, FREE_STATE)[self._firsts]
        """Lexicographic rank of the best edit script for each segment and entry state."""

    def least_edits(
        self, entry_states: np.ndarray
    ) -> tuple[np.ndarray, dict, np.ndarray]:
        """Return segment costs, concatenated edits and their offsets for the given entry states.

        Each edit has a letter code, the ``row`` it applies at or before, and the expected ``role``.
        """
        segment_idx, (system_start, user_start) = (
            np.arange(len(entry_states)),
            _START_STATES,
        )
        order = np.lexsort((self.ranks[:, _START_STATES], self.costs[:, _START_STATES]))
        entry_states = np.where(
            entry_states == FREE_STATE,
            np.where(order[:, 0], user_start, system_start),
            entry_states,
        )
        nodes, offsets = self._paths.walk(FREE_STATE * self._firsts + entry_states)
        edits = {
            "edit": np.array(EDITS)[self._paths.letters[nodes]],
            "row": (nodes // FREE_STATE - self._firsts.repeat(np.diff(offsets))).astype(
                np.int32
            ),
            "role": np.array(ROLES)[_EXPECTED_ROLE[nodes % FREE_STATE]],
        }
        return self.costs[segment_idx, entry_states].astype(np.int64), edits, offsets


@cache
def _build_transition_costs(costs: EditCosts) -> np.ndarray:
    """Return the minimum cost to consume one row or end marker, by from-state, to-state and kind.

    An end marker is ``_END``, or ``_PAUSE`` plus a state. It leads only to ``FREE_STATE``, which
    passes through all later layers at zero cost, so concatenated segments remain independent.
    """
    arc_costs = costs.of_arcs()[np.minimum(np.arange(_PAUSE + FREE_STATE), _PAUSE)]
    cross_layer, same_layer = np.full(
        (2, FREE_STATE + 1, FREE_STATE + 1, len(arc_costs)), np.inf
    )
    for (state, edit), next_state in np.ndenumerate(_STATE_AFTER):
        table = cross_layer if _ADVANCES[edit] else same_layer
        table[state, next_state] = np.minimum(
            table[state, next_state], arc_costs[:, state, edit]
        )
    same_layer[np.diag_indices(FREE_STATE + 1)] = cross_layer[
        FREE_STATE, FREE_STATE
    ] = cross_layer[_USER, FREE_STATE, _END] = 0
    cross_layer[_STATES, FREE_STATE, _PAUSE + np.array(_STATES)] = 0
    # Insertions come first. More than three consecutive insertions would revisit a state.
    return reduce(_min_plus_product, [same_layer, same_layer, same_layer, cross_layer])


def _min_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the min-plus matrix product: the minimum costs across two consecutive layers."""
    return reduce(
        np.minimum, (first[:, via, None] + second[via] for via in range(FREE_STATE + 1))
    )


def _costs_to_go(layers: np.ndarray) -> np.ndarray:
    """Return each state's cost-to-go before each layer and after the last one.

    Adjacent layers are combined in pairs and solved recursively, which takes O(log n) steps.
    """
    n_layers = layers.shape[2]
    parity = layers.shape[2] % 2
    cost_to_go = np.full((FREE_STATE + 1, n_layers + 1), np.inf)
    cost_to_go[FREE_STATE] = 0
    if n_layers:
        pairs = _min_plus_product(
            layers[..., parity::2].copy(), layers[..., parity + 1 :: 2].copy()
        )
        cost_to_go[:, parity::2] = _costs_to_go(pairs)
        cost_to_go[:, 1 - parity :: 2] = (
            layers[..., 1 - parity :: 2] + cost_to_go[:, 2 - parity :: 2]
        ).min(axis=1)
    return cost_to_go


def summarise_segment(kinds: np.ndarray, costs: EditCosts) -> np.ndarray:
    """Summarise a segment so that it can be combined with the rest of its conversation.

    The summary holds the cost and rank of the best edit script, by exit state and entry state.
    """
    exit_states = np.arange(FREE_STATE + 1)
    graph = EditGraph(
        np.tile(kinds, len(exit_states)),
        np.arange(FREE_STATE + 2) * len(kinds),
        exit_states,
        costs,
    )
    return np.stack([graph.costs, graph.ranks], axis=2).ravel()


def states_between(segments: Sequence[Sequence[float]]) -> list[int]:
    """Return the best edit script's states before, between and after the segments.

    ``segments`` holds each segment's ``summarise_segment`` result. No edit script is a prefix of
    another for the same rows, so the first differing rank determines their order.
    """
    suffix_by_state, backpointers = {FREE_STATE: (0, 0)}, []
    for segment in reversed(segments):
        table = np.reshape(segment, (FREE_STATE + 1, FREE_STATE, 2)).tolist()
        best = [
            min(
                (
                    table[exit_state][entry][0] + cost,
                    (table[exit_state][entry][1], rank),
                    exit_state,
                )
                for exit_state, (cost, rank) in suffix_by_state.items()
            )
            for entry in _STATES
        ]
        rank_keys = sorted(rank_key for _, rank_key, _ in best)
        suffix_by_state = {
            entry: (cost, rank_keys.index(rank_key))
            for entry, (cost, rank_key, _) in enumerate(best)
        }
        backpointers.append([exit_state for *_, exit_state in best])

    states = [min(_START_STATES, key=suffix_by_state.get)]
    for exit_by_entry in reversed(backpointers):
        states.append(exit_by_entry[states[-1]])
    return states

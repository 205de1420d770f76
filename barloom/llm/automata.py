"""Probabilistic automata, inferred by merging the states of a prefix tree (ALERGIA: Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END_SYMBOL = "$"

# Pseudocount for additive smoothing, so that unseen transitions have a nonzero probability.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class Automaton:
    """A transition table: ``moves[state][symbol]`` is (log probability, next state).

    State 0 is the start state, and the symbols include ``END_SYMBOL``.
    """

    moves: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, symbols: str) -> float:
        """Return the log probability that the automaton generates exactly this string."""
        return self.walk(symbols + END_SYMBOL)[0]

    def walk(self, symbols: str, state: int = 0) -> tuple[float, int]:
        """Return the log probability of emitting ``symbols`` from ``state``, and the resulting state."""
        total = 0.0
        for symbol in symbols:
            log_prob, state = self.moves[state][symbol]
            total += log_prob
        return total, state


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    after: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[str], alphabet: str, significance: float = 0.05
) -> Automaton:
    """Infer an automaton from example strings. A lower ``significance`` merges more states.

    Uses red-blue state merging from the root outwards, most frequent state first. Each candidate is merged into
    the first red (finalized) state that passes a recursive Hoeffding compatibility test, or else promoted to red.
    """
    red_states = {_build_prefix_tree(examples): 0}

    def get_frontier_edges() -> list[tuple[_State, str]]:
        return [
            (state, symbol)
            for state in red_states
            for symbol, child in state.after.items()
            if child not in red_states
        ]

    while edges := get_frontier_edges():
        parent, symbol = max(edges, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.after[symbol]
        merge_target = next(
            (
                state
                for state in red_states
                if _are_compatible(state, child, significance)
            ),
            None,
        )
        if merge_target is None:
            red_states[child] = len(red_states)
        else:
            parent.after[symbol] = merge_target
            _merge_subtree(child, merge_target)

    def build_transition(state: _State, symbol: str) -> tuple[float, int]:
        prob = (state.counts[symbol] + _SMOOTHING) / (
            state.counts.total() + _SMOOTHING * (len(alphabet) + 1)
        )
        return math.log(prob), red_states[state.after.get(symbol, state)]

    return Automaton(
        [
            {
                symbol: build_transition(state, symbol)
                for symbol in alphabet + END_SYMBOL
            }
            for state in red_states
        ]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.after.setdefault(symbol, _State())
        state.counts[END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = scale * (n_left**-0.5 + n_right**-0.5)
        if bound >= 1:
            continue
        if any(
            abs(left.counts[s] / n_left - right.counts[s] / n_right) > bound
            for s in left.counts | right.counts
        ):
            return False
        stack += [
            (left.after[symbol], child)
            for symbol, child in right.after.items()
            if symbol in left.after
        ]
    return True


def _merge_subtree(subtree: _State, state: _State) -> None:
    stack = [(subtree, state)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.after.items():
            if symbol in target.after:
                stack.append((child, target.after[symbol]))
            else:
                target.after[symbol] = child

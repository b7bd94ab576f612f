"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer storing each state's arcs by input symbol and its final weight. The start state is 0."""

    arcs: list[dict[str, list[Arc]]]
    final_weights: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer by enumerating all states reachable from `start` through `transition`."""
        states, state_ids, arcs = [start], {start: 0}, []

        def intern_state(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    symbol: [
                        (out, weight, intern_state(dst))
                        for out, weight, dst in transition(state, symbol)
                    ]
                    for symbol in alphabet
                }
            )
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs[state[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        def final_weight(state: tuple[int, int]) -> float:
            return self.final_weights[state[0]] * other.final_weights[state[1]]

        return self.explore(self.arcs[0], (0, 0), transition, final_weight)

    def output_weights(
        self, symbols: Sequence[str], outputs: frozenset[str]
    ) -> dict[tuple[int, str], float]:
        """Sum the weights of accepting paths that emit each of `outputs` at each position, using forward-backward."""
        forward = [{0: 1.0}]
        for symbol in symbols:
            next_forward = defaultdict(float)
            for state, forward_weight in forward[-1].items():
                for _, weight, next_state in self.arcs[state][symbol]:
                    next_forward[next_state] += forward_weight * weight
            forward.append(next_forward)

        totals = defaultdict(float)
        backward = {state: self.final_weights[state] for state in forward.pop()}
        for position in reversed(range(len(symbols))):
            next_backward = backward
            backward = defaultdict(float)
            for state, forward_weight in forward.pop().items():
                for output, weight, next_state in self.arcs[state][symbols[position]]:
                    if backward_weight := weight * next_backward[next_state]:
                        backward[state] += backward_weight
                        if output in outputs:
                            totals[position, output] += forward_weight * backward_weight
        return totals

"""Probabilistic automata learned from example strings by merging compatible states."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass, field

#: Confidence of the test that two states behave alike; smaller values merge more.
ALPHA = 0.05


_CLASSES = str.maketrans(
    string.digits + string.ascii_letters, "0" * 10 + "f" * 6 + "z" * 20 + "F" * 6 + "Z" * 20
)
#: The share of a step that no example takes, before it is divided by the examples that came so far.
_UNSEEN = 0.01


def shape(text: str) -> str:
    """The class of every character: digit, hex letter or other letter by case, or itself.

    A shape is its own shape, and scores like all texts that have it.
    """
    return text.translate(_CLASSES)


@dataclass
class _State:
    seen: int = 0
    ends: int = 0
    counts: Counter = field(default_factory=Counter)
    next: dict[str, int] = field(default_factory=dict)


class Automaton:
    """A probabilistic automaton over character classes.

    The prefix tree of the examples is folded from the root outwards: a state is merged into
    an earlier one if the shares of their endings and next symbols differ by no more than
    chance allows, here and in all states that follow.
    """

    def __init__(self, examples: list[str]) -> None:
        self._states = [_State()]
        for text in examples:
            at = 0
            self._states[0].seen += 1
            for char in shape(text):
                state = self._states[at]
                state.counts[char] += 1
                if char not in state.next:
                    state.next[char] = len(self._states)
                    self._states.append(_State())
                at = state.next[char]
                self._states[at].seen += 1
            self._states[at].ends += 1
        settled = self._fold()
        #: By state and class: the log-likelihood of the step, and the state it leads to.
        self._steps = {x: self._likelihoods(self._states[x]) for x in settled}
        self._unseen = {x: math.log(_UNSEEN / (self._states[x].seen + 1)) for x in settled}
        del self._states  # only learning needs the tree of examples

    @staticmethod
    def _likelihoods(state: _State) -> dict[str, tuple[float, int]]:
        return {char: (math.log((n + _UNSEEN) / (state.seen + 1)), state.next[char]) for char, n in state.counts.items()}

    def _alike(self, one: int, two: int) -> bool:
        stack = [(one, two)]
        while stack:
            a, b = (self._states[x] for x in stack.pop())
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (a.seen**-0.5 + b.seen**-0.5)
            if abs(a.ends / a.seen - b.ends / b.seen) > bound:
                return False
            if any(abs(a.counts[x] / a.seen - b.counts[x] / b.seen) > bound for x in a.counts.keys() | b.counts.keys()):
                return False
            stack += [(a.next[x], b.next[x]) for x in a.next.keys() & b.next.keys()]
        return True

    def _merge(self, into: int, tree: int) -> None:
        stack = [(into, tree)]
        while stack:
            a, b = (self._states[x] for x in stack.pop())
            a.seen, a.ends = a.seen + b.seen, a.ends + b.ends
            a.counts.update(b.counts)
            for char, child in b.next.items():
                if char in a.next:
                    stack.append((a.next[char], child))
                else:
                    a.next[char] = child

    def _fold(self) -> list[int]:
        """Merge the states; returns those that are left."""
        settled, border = [0], [(0, char) for char in sorted(self._states[0].next)]
        while border:
            parent, char = border.pop(0)
            state = self._states[parent].next[char]
            if state in settled:
                continue
            match = next((x for x in settled if self._alike(x, state)), None)
            if match is None:
                settled.append(state)
                border += [(state, x) for x in sorted(self._states[state].next)]
            else:
                self._states[parent].next[char] = match
                self._merge(match, state)
                border = list(dict.fromkeys(border + [(x, y) for x in settled for y in sorted(self._states[x].next) if self._states[x].next[y] not in settled]))
        return settled

    def score(self, text: str) -> float:
        """Mean log-likelihood of a character's class; unseen steps count as rare."""
        at: int | None = 0
        total = 0.0
        for char in shape(text):
            if at is None:
                total += math.log(_UNSEEN)
            else:
                step, at = self._steps[at].get(char) or (self._unseen[at], None)
                total += step
        return total / max(1, len(text))

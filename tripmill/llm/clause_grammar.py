"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each model one feature of a clause. They are composed into one transducer
that reads word classes and emits matches. Weights multiply under composition, so "you idiot" counts
double, while "he is not an idiot" and "she said you were an idiot" are heavily down-weighted.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce


class Symbol(IntEnum):
    """The input word classes, and the two match types that the grammar rewrites them to."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    VIOLENCE = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    CONTRAST = 8
    QUOTE = 9
    ABUSE = 10
    THREAT = 11


MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)

# English lexicon by class. Words split on apostrophes: "ll" is from "I'll" and "t" from "isn't".
ENGLISH_WORDS = {
    Symbol.INSULT: (
        "asshole bastard bitch cretin dimwit disgusting dumbass halfwit idiot idiotic idiots "
        "imbecile jackass loser losers lowlife moron moronic morons pathetic scum scumbag stupid "
        "worthless"
    ),
    Symbol.INTENSIFIER: "absolute complete damn fucking really so such total totally utter very",
    Symbol.INTENT: "gonna going ll shall should wanna want will",
    Symbol.VIOLENCE: "beat choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.TARGET: "u ur ya you your yourself yourselves",
    Symbol.NEGATION: "cannot hardly neither never nobody nor not t",
    Symbol.REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.CONTRAST: "although but however yet",
}

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer that emits one output symbol per input symbol.

    `arcs[state][symbol]` holds the next state, output symbol and weight. The start state is 0.
    """

    arcs: list[list[Arc]]

    @classmethod
    def explore(
        cls, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> Transducer:
        """Build a transducer from the states reachable from `start` via `transition`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            state_arcs = []
            for symbol in Symbol:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                state_arcs.append((state_ids[next_state], output, weight))
            arcs.append(state_arcs)
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.explore((0, 0), transition)

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[Symbol, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight


@dataclass(frozen=True)
class Grammar:
    """Context-dependent weight multipliers for matches; `reach` is the scope length in words."""

    intensified: float = 1.25
    intended_threat: float = 3.0
    targeted: float = 2.0
    negated: float = 0.05
    reported: float = 0.15
    reach: int = 4

    def parts(self) -> list[Transducer]:
        """Return the five transducers in composition order."""
        return [
            Transducer.explore(False, self._insult),
            Transducer.explore((0, 0, False), self._threat),
            Transducer.explore(0, self._target),
            Transducer.explore(0, self._negation),
            Transducer.explore((False, False), self._reported_speech),
        ]

    def compile(self) -> Transducer:
        """Compose all parts into a single transducer."""
        return reduce(Transducer.compose, self.parts())

    def _insult(self, is_intensified: bool, symbol: Symbol) -> Arc:
        """Tag an insult as abuse, up-weighted after an intensifier or another insult."""
        if symbol == Symbol.INSULT:
            return True, Symbol.ABUSE, self.intensified if is_intensified else 1.0
        return symbol == Symbol.INTENSIFIER, symbol, 1.0

    def _threat(self, state: tuple[int, int, bool], symbol: Symbol) -> Arc:
        """Tag violence directed at the addressee as a threat, up-weighted after stated intent."""
        intent_remaining, violence_remaining, has_intent = state
        if symbol == Symbol.INTENT:
            return (self.reach, 0, False), symbol, 1.0
        if symbol == Symbol.VIOLENCE:
            return (0, 2, intent_remaining > 0), symbol, 1.0
        if symbol == Symbol.TARGET and violence_remaining:
            return (
                (0, 0, False),
                Symbol.THREAT,
                self.intended_threat if has_intent else 1.0,
            )
        violence_remaining = max(violence_remaining - 1, 0)
        return (
            (
                max(intent_remaining - 1, 0),
                violence_remaining,
                has_intent and violence_remaining > 0,
            ),
            symbol,
            1.0,
        )

    def _target(self, remaining: int, symbol: Symbol) -> Arc:
        """Weight abuse as targeted when it closely follows a reference to the addressee."""
        weight = self.targeted if remaining and symbol == Symbol.ABUSE else 1.0
        return self._scope(remaining, symbol, Symbol.TARGET), symbol, weight

    def _negation(self, remaining: int, symbol: Symbol) -> Arc:
        """Down-weight a match within the scope of a negation."""
        weight = self.negated if remaining and symbol in MATCH_SYMBOLS else 1.0
        return self._scope(remaining, symbol, Symbol.NEGATION), symbol, weight

    def _reported_speech(self, state: tuple[bool, bool], symbol: Symbol) -> Arc:
        """Down-weight a match as reported speech after a reporting verb or inside quotes."""
        in_report, in_quotes = state
        weight = (
            self.reported
            if (in_report or in_quotes) and symbol in MATCH_SYMBOLS
            else 1.0
        )
        ends_report = symbol == Symbol.CONTRAST or (
            in_quotes and symbol == Symbol.QUOTE
        )
        in_report = symbol == Symbol.REPORT or (in_report and not ends_report)
        return (in_report, in_quotes != (symbol == Symbol.QUOTE)), symbol, weight

    def _scope(self, remaining: int, symbol: Symbol, trigger: Symbol) -> int:
        """Return the number of words remaining in a scope after reading `symbol`."""
        if symbol == trigger:
            return self.reach
        return 0 if symbol == Symbol.CONTRAST else max(remaining - 1, 0)

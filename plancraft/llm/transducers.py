"""Weighted finite-state transducers as transition tables, and their composition.

A transducer reads symbols, writes one for each, and adds up the weights of the
arcs it takes. Weights are vectors, so that one walk counts several things. A
state has at most one arc a symbol; a transducer that must guess what comes
later has several starts instead, and only the walk that ends in a final state
counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

State = Hashable
Weight = tuple[int, ...]


class Arc(NamedTuple):
    to: State
    writes: str
    weight: Weight


class Transducer(NamedTuple):
    starts: tuple[State, ...]
    finals: frozenset[State]
    arcs: dict[tuple[State, str], Arc]


def _sum(a: Weight, b: Weight) -> Weight:
    return tuple(x + y for x, y in zip(a, b, strict=True))


def with_copies(starts: Sequence[State], finals: Iterable[State], arcs: dict[tuple[State, str], Arc | None], symbols: Sequence[str], nothing: Weight) -> Transducer:
    """A transducer that stays where it is and copies every symbol its table doesn't name; None in the table refuses one."""
    states = {*starts, *finals, *(state for state, _ in arcs), *(arc.to for arc in arcs.values() if arc)}
    table = {(state, s): Arc(state, s, nothing) for state in states for s in symbols} | arcs
    return Transducer(tuple(starts), frozenset(finals), {at: arc for at, arc in table.items() if arc})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with what ``first`` writes; states that no start reaches are left out."""
    starts = tuple(itertools.product(first.starts, second.starts))
    symbols = {symbol for _, symbol in first.arcs}
    arcs, seen, open_states = {}, set(starts), list(starts)
    while open_states:
        state = open_states.pop()
        for symbol in symbols:
            a = first.arcs.get((state[0], symbol))
            b = a and second.arcs.get((state[1], a.writes))
            if b:
                to = (a.to, b.to)
                arcs[state, symbol] = Arc(to, b.writes, _sum(a.weight, b.weight))
                if to not in seen:
                    seen.add(to)
                    open_states.append(to)
    return Transducer(starts, frozenset(s for s in seen if s[0] in first.finals and s[1] in second.finals), arcs)


def walks(machine: Transducer, symbols: Sequence[str], nothing: Weight) -> list[tuple[list[str], Weight]]:
    """What every accepted walk over ``symbols`` writes and weighs."""
    found = []
    for state in machine.starts:
        written, total = [], nothing
        for symbol in symbols:
            arc = machine.arcs.get((state, symbol))
            if arc is None:
                break
            state = arc.to
            written.append(arc.writes)
            if arc.weight != nothing:
                total = _sum(total, arc.weight)
        else:
            if state in machine.finals:
                found.append((written, total))
    return found

"""Find the terms of a lexicon in texts, misspelled ones included.

A trie of the terms is intersected with Levenshtein automata: the result is one deterministic automaton that accepts every
word within one edit of a term. It reads all words of a batch at once, letter by letter, and drops words as soon as no
term is near. Words end at every character that is no letter; where a single digit or sign stands between letters, the word
around it is read as well, as it may hide a term.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from berth.llm.words import Texts

_OTHER = 1
#: Stands for any digit or sign between letters.
_SIGN = "*"
#: Terms shorter than this match only exactly, as too many ordinary words are one edit away.
MIN_FUZZY_LENGTH = 5
#: Entry of `edits` for a term that a digit or sign within the word disguises.
DISGUISED = 2


class Automaton(NamedTuple):
    """`moves[state, letter class]` leads to the next state, 0 to none; a word that ends in a state has `term` and `edits`."""

    letters: dict[str, int]
    moves: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def build_automaton(terms: list[str]) -> Automaton:
    """Compile lower-case terms; an exact match wins over a near one, then the earlier term.

    A digit or sign may replace an inner letter of short terms too: hardly any ordinary word is spelled so.
    """
    short = [(number, term) for number, term in enumerate(terms) if len(term) < MIN_FUZZY_LENGTH]
    spellings = [*enumerate(terms), *((number, term[:i] + _SIGN + term[i + 1 :]) for number, term in short for i in range(1, len(term) - 1))]
    children: list[dict[str, int]] = [{}]
    ends: list[int] = [-1]
    fuzzy: list[bool] = [False]
    for number, term in spellings:
        node = 0
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                ends.append(-1)
                fuzzy.append(False)
            fuzzy[node] |= len(term) >= MIN_FUZZY_LENGTH
            node = children[node][letter]
        ends[node] = number if ends[node] < 0 else ends[node]
        fuzzy[node] |= len(term) >= MIN_FUZZY_LENGTH

    def closed(exact: int | None, near: set[int]) -> tuple[int | None, frozenset[int]]:
        """Add the places reached by leaving out a letter of the term."""
        if exact is not None:
            near |= {child for child in children[exact].values() if fuzzy[child]}
        return exact, frozenset(near)

    letters = {letter: i + 2 for i, letter in enumerate(sorted(set("".join(term for _, term in spellings))))}
    start = closed(0, set())
    states, todo, moves = {start: 1}, [start], [np.zeros(len(letters) + 2, np.int32)]
    while todo:
        exact, near = state = todo.pop()
        targets: dict[str | None, set[int]] = {}
        for node in near:
            for letter, child in children[node].items():
                if fuzzy[child]:
                    targets.setdefault(letter, set()).add(child)
        # A wrong or an extra letter, whatever it is.
        slips = set() if exact is None else {n for n in (exact, *children[exact].values()) if fuzzy[n]}
        own = {} if exact is None else children[exact]
        row = np.zeros(len(letters) + 2, np.int32)
        for letter in [*letters, None] if slips else {*targets, *own}:
            after = closed(own.get(letter), targets.get(letter, set()) | slips)
            if after == (None, frozenset()):
                continue
            if after not in states:
                states[after] = len(states) + 1
                todo.append(after)
            row[letters.get(letter, _OTHER)] = states[after]
        while len(moves) <= states[state]:
            moves.append(row)
        moves[states[state]] = row
    while len(moves) <= len(states):
        moves.append(np.zeros(len(letters) + 2, np.int32))

    term, edits = np.full(len(states) + 1, -1, np.int32), np.zeros(len(states) + 1, np.int8)
    for (exact, near), number in states.items():
        if exact is not None and ends[exact] >= 0:
            term[number] = ends[exact]
        elif found := [ends[n] for n in near if ends[n] >= 0 and len(terms[ends[n]]) >= MIN_FUZZY_LENGTH]:
            term[number], edits[number] = min(found), 1
    return Automaton(letters, np.array(moves), term, edits)


@cache
def _lower_case() -> np.ndarray:
    """The lower-case code of every letter, 2 if that is more than one character; 0 for space, 1 for digits and signs."""
    codes = np.ones(0x110000, np.int32)
    for code in range(0x33480):  # no letters beyond
        if (letter := chr(code)).isalpha():
            low = letter.lower()
            codes[code] = ord(low) if len(low) == 1 else 2
        elif letter.isspace():
            codes[code] = 0
    return codes


def letter_classes(automaton: Automaton) -> np.ndarray:
    """The class of every character: 1 for letters that no term has, 0 for space, below 0 for digits and signs. Case is ignored."""
    classes = np.full(0x110000, _OTHER, np.int16)
    classes[:2] = 0, -automaton.letters.get(_SIGN, _OTHER)
    for letter, number in automaton.letters.items():
        if letter != _SIGN:
            classes[ord(letter)] = number
    return classes[_lower_case()]


class Hits(NamedTuple):
    """Found words: the row of each, its first and last character within the row, the term and the edits (or DISGUISED)."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


def find_terms(texts: Texts, automaton: Automaton, classes: np.ndarray) -> Hits:
    data, offsets = texts
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    kinds = classes[codes]
    inside = kinds > 0
    before = np.concatenate([[False], inside[:-1]])[: len(inside)]
    before[begins[:-1][begins[:-1] < len(inside)]] = False
    starts = np.flatnonzero(inside & ~before)
    stops = np.concatenate([np.flatnonzero(~inside), [len(inside)]])
    ends = np.minimum(stops[np.searchsorted(stops, starts)], begins[np.searchsorted(begins, starts, side="right")]) if len(starts) else starts

    # Words with one digit or sign inside follow the plain ones.
    plain, rows = len(starts), np.searchsorted(begins, starts, side="right") - 1
    left = np.flatnonzero((starts[1:] == ends[:-1] + 1) & (rows[1:] == rows[:-1]))
    left = left[kinds[ends[left]] < 0]
    starts, ends, kinds = np.concatenate([starts, starts[left]]), np.concatenate([ends, ends[left + 1]]), np.abs(kinds)

    final = np.zeros(len(starts), np.int32)
    live, states, step = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
    while len(live):
        states = automaton.moves[states, kinds[starts[live] + step]]
        step += 1
        over = starts[live] + step == ends[live]
        final[live[over]] = states[over]
        going = (states > 0) & ~over
        live, states = live[going], states[going]
    terms, edits = automaton.term[final], automaton.edits[final]
    # In "knave's" the plain word is the term already.
    exact = (terms[:plain] >= 0) & (edits[:plain] == 0)
    terms[plain:][exact[left] | exact[left + 1]] = -1
    edits[plain:] = DISGUISED
    found = np.flatnonzero(terms >= 0)
    found = found[np.argsort(starts[found], kind="stable")]
    rows = np.searchsorted(begins, starts[found], side="right") - 1
    return Hits(rows, starts[found] - begins[rows], ends[found] - begins[rows], terms[found], edits[found])

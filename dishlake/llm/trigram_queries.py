"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index" (2012). The condition is a
prefilter that may have false positives but never false negatives. Trigrams are ASCII, with A-Z
lower-cased. Patterns are parsed with Python's regex parser, and any pattern that it cannot
interpret the same way as Java yields ``MATCH_ALL``.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from re import _constants as codes
from re import _parser
from typing import NamedTuple

# With more alternatives than this at one position, its trigrams are not worth looking up.
MAX_ALTERNATIVES = 16

_UNKNOWN_SUFFIXES = frozenset({""})
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)
# Escapes and flags that Python and Java both accept but interpret differently.
_AMBIGUOUS_SYNTAX = re.compile(r"\\[v0-9]|\(\?[a-z-]*[ux]")


class TrigramCondition(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``parts``, each a trigram or a nested condition."""

    needs_all: bool
    parts: frozenset[TrigramCondition | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = TrigramCondition(True, frozenset())


def build_trigram_condition(pattern: str) -> TrigramCondition:
    """Return a necessary condition for a match, or ``MATCH_ALL`` if no trigram is required."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            nodes = _parser.parse(pattern)
    except (re.error, Warning):
        return MATCH_ALL
    return _analyse_sequence(nodes, _UNKNOWN_SUFFIXES)[0]


def _analyse_sequence(
    nodes: Iterable[tuple], suffixes: frozenset[str]
) -> tuple[TrigramCondition, frozenset[str]]:
    """Return the condition for regex nodes preceded by one of ``suffixes``, and the new suffixes.

    A suffix is the known part of the last two matched characters.
    """
    required = set()
    for opcode, argument in nodes:
        if chars := _get_literal_chars(opcode, argument):
            ngrams = {suffix + char for suffix in suffixes for char in chars}
            if len(ngrams) <= MAX_ALTERNATIVES and all(
                len(ngram) == 3 for ngram in ngrams
            ):
                required.add(_any_of(ngrams))
            suffixes = frozenset(ngram[-2:] for ngram in ngrams)
        elif opcode is codes.BRANCH:
            conditions, branch_suffixes = zip(
                *(_analyse_sequence(branch, suffixes) for branch in argument[1])
            )
            if MATCH_ALL not in conditions:
                required.add(_any_of(set(conditions)))
            suffixes = frozenset().union(*branch_suffixes)
        elif opcode in (codes.SUBPATTERN, codes.ATOMIC_GROUP):
            inner, suffixes = _analyse_sequence(
                argument[-1] if opcode is codes.SUBPATTERN else argument, suffixes
            )
            required |= inner.parts
        elif opcode in _REPEAT_OPCODES:
            min_repeats, max_repeats, body = argument
            inner, suffixes = _analyse_sequence(
                list(body) * min(min_repeats, 3), suffixes
            )
            required |= inner.parts
            if max_repeats == min(min_repeats, 3) + 1:
                suffixes |= _analyse_sequence(body, suffixes)[1]
            elif max_repeats > min(min_repeats, 3):
                suffixes = _UNKNOWN_SUFFIXES
        elif opcode not in _ZERO_WIDTH_OPCODES:
            suffixes = _UNKNOWN_SUFFIXES
    return TrigramCondition(True, frozenset(required)), suffixes


def _any_of(parts: set) -> TrigramCondition | str:
    return (
        parts.copy().pop()
        if len(parts) == 1
        else TrigramCondition(False, frozenset(parts))
    )


def _get_literal_chars(opcode: object, argument) -> set[str]:
    """Return the lower-cased characters of an ASCII literal or small class, else an empty set."""
    code_points = set()
    for kind, value in argument if opcode is codes.IN else [(opcode, argument)]:
        if kind is codes.LITERAL and value < 128:
            code_points.add(value)
        elif kind is codes.RANGE and value[1] < 128:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return set()
    chars = {chr(code_point).lower() for code_point in code_points}
    return chars if len(chars) <= MAX_ALTERNATIVES else set()

"""Boolean trigram queries: what a text must contain before a regex can match it."""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser

# A query is an AND of clauses; a clause is an OR of trigram sets; all trigrams
# of one set must occur.
Query = list[list[frozenset[str]]]

MAX_STRINGS = 64


def _join(parts) -> set[str] | None:
    """All strings a sequence of sub-patterns can match, or None if too many."""
    texts = {""}
    for options in parts:
        if options is None or len(texts) * len(options) > MAX_STRINGS:
            return None
        texts = {a + b for a, b in product(texts, options)}
    return texts


def _strings(op, value) -> set[str] | None:
    """All strings one sub-pattern can match, or None if they are too many to list."""
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return {chr(char).lower() for _, char in value}
    if op is ops.SUBPATTERN:
        return _join(_strings(*item) for item in value[3])
    if op is ops.BRANCH:
        branches = [_join(_strings(*item) for item in branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if op is ops.MAX_REPEAT and value[1] == 1:
        once = _join(_strings(*item) for item in value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return {""} if op is ops.AT else None


def _clause(texts: set[str]) -> list[frozenset[str]]:
    """The trigram sets of alternative strings, without sets that include another one."""
    sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_query(pattern: str) -> Query:
    """Derive the query of a regex over lower-cased text.

    Neighbouring parts with few possible strings are joined; any other part ends
    the run.  A run with an alternative shorter than three characters demands
    nothing.  An empty query means that every text has to be scanned.
    """
    query: Query = []
    run = {""}
    for op, value in [*_parser.parse(pattern), (ops.ANY, None)]:
        options = _strings(op, value)
        joined = _join([run, options])
        if joined is not None:
            run = joined
            continue
        if all(len(text) >= 3 for text in run):
            query.append(_clause(run))
        run = options or {""}
    return query

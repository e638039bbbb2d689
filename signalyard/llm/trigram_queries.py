"""Convert a regular expression to a Boolean trigram query that every match must satisfy (Cox, 2012)."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as nodes
from re import _parser

from signalyard.llm.expressions import quoted

_MAX_ALTERNATIVES = 16
# Flags and character classes that Java interprets differently from Python.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\(\?[a-zA-Z]*[uUx]|&&|(?<!\\)(?:\\\\)*\[(?:\\.|[^\]\\])*\["
)


@dataclass(frozen=True)
class Query:
    """Trigrams and subqueries combined with AND or OR. An empty AND matches every document."""

    operator: str
    operands: frozenset["Query | str"]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {operand} if isinstance(operand, str) else operand.trigrams
                for operand in self.operands
            )
        )

    def sql(self, array_expr: str) -> str:
        """Render the query as a SQL predicate on ``array_expr``, the array of a document's trigrams."""
        conditions = (
            (
                f"array_contains({array_expr}, {quoted(operand)})"
                if isinstance(operand, str)
                else operand.sql(array_expr)
            )
            for operand in self.operands
        )
        return "(" + (f" {self.operator} ".join(sorted(conditions)) or "true") + ")"


MATCH_ALL = Query("AND", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query over lowercase ASCII trigrams that accepts every text matched by the Java regex ``pattern``.

    Falls back to ``MATCH_ALL`` for Java-only syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    operands = frozenset().union(
        *(query.operands if query.operator == "AND" else {query} for query in queries)
    )
    return Query("AND", operands)


def _any_of(queries: Iterable[Query]) -> Query:
    operands = frozenset(queries)
    if MATCH_ALL in operands:
        return MATCH_ALL
    return next(iter(operands)) if len(operands) == 1 else Query("OR", operands)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's exact set of matching strings to a query. An existing query is returned unchanged."""
    if isinstance(known, Query):
        return known
    return _any_of(map(_covering_trigrams, known))


def _covering_trigrams(text: str) -> Query:
    """Build an AND query with just enough trigrams to cover every character of ``text``.

    The remaining overlapping trigrams would require reading more postings while pruning few extra documents.
    """
    if len(text) < 3:
        return MATCH_ALL
    return Query(
        "AND",
        frozenset(
            text[i : i + 3] for i in (*range(0, len(text) - 3, 3), len(text) - 3)
        ),
    )


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | Query:
    required, strings = [], {""}
    for node_result in (_analyse_node(*item) for item in items):
        if isinstance(node_result, Query):
            required += [_as_query(strings), node_result]
            strings = {""}
        elif len(strings) * len(node_result) > _MAX_ALTERNATIVES:
            required.append(_as_query(strings))
            strings = node_result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in node_result}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyse_alternation(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        strings = set().union(*alternatives)
        if len(strings) <= _MAX_ALTERNATIVES:
            return strings
    return _any_of(map(_as_query, alternatives))


def _analyse_node(opcode: int, value) -> set[str] | Query:
    match opcode:
        case nodes.LITERAL if 0x20 <= value <= 0x7E:
            return {chr(value).lower()}
        case nodes.IN:
            return _analyse_alternation([_analyse_node(*member) for member in value])
        case nodes.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case nodes.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case nodes.ATOMIC_GROUP:
            return _analyse_sequence(value)
        case nodes.AT | nodes.ASSERT | nodes.ASSERT_NOT:
            return {""}
        case nodes.MAX_REPEAT | nodes.MIN_REPEAT | nodes.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([{""}, _analyse_sequence(body)])
            # Repetitions beyond the third add no new trigrams.
            unrolled = _analyse_sequence(list(body) * min(min_repeats, 3))
            return unrolled if min_repeats == max_repeats <= 3 else _as_query(unrolled)
    return MATCH_ALL

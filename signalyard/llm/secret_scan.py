"""Scan documents for credentials using an inverted trigram index.

Each rule's regex is compiled to a Boolean trigram query. Evaluating the query against the postings selects candidate
documents, and the regex runs only on those. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from signalyard.functions.columns import aliased_columns
from signalyard.llm.expressions import ASCII_LOWERED, let, quoted, prefix_sums
from signalyard.llm.frames import wrap_with_doc_key
from signalyard.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from signalyard.storage.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    ``pattern`` is a Java regex that must not match the empty string. A match is reported only if capture group
    ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented formats of common tokens and keys.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{3,128}+@"),
)
RULES = BASE_RULES + TOKEN_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build a (``trigram``, ``doc``) posting for each distinct lowercased, printable ASCII trigram in each document.

    To support arbitrary rules later, persist the full index sorted by trigram. For a one-off scan, pass the
    ``trigrams`` that its rules need and only those are indexed.
    """
    if trigrams is None:
        doc_trigrams = rf"array_distinct(regexp_extract_all({ASCII_LOWERED}, r'(?=([\x20-\x7E]{{3}}))', 1))"
    else:
        query_trigrams = (
            f"CAST(array({', '.join(map(quoted, sorted(trigrams)))}) AS array<string>)"
        )
        doc_trigrams = let(
            f"filter({query_trigrams}, trigram -> contains(lowered, trigram))",
            lowered=ASCII_LOWERED,
        )
    return wrap_with_doc_key(docs).selectExpr(
        f"explode({doc_trigrams}) AS trigram", "doc"
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Find the spans in each document that match the secret detection rules.

    Returns one row per input row with ``doc_id`` and ``spans``. Each span has a ``kind``, a ``start`` and an exclusive
    ``end``, with offsets in code points. Each rule yields its leftmost non-overlapping matches, but matches of
    different rules may overlap. Spans are sorted by start, then by rule order.

    ``index`` is a persisted ``build_trigram_index`` result for the same documents. If omitted, an index is built.

    Null or empty text has no spans. IDs may be null or duplicated, as each row is scanned using its own text.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    prefilters = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    keyed_df = wrap_with_doc_key(docs)
    if prefilters:
        keyed_df = keyed_df.join(
            materialize(_find_candidate_docs(docs, index, prefilters)), "doc", "left"
        )
    rule_spans = (
        f"IF({f'admitted_{rule_id}' if rule_id in prefilters else 'text IS NOT NULL'}, {_match_spans(rule_id, rule)}, array())"
        for rule_id, rule in enumerate(rules)
    )
    spans = f"transform(sort_array(concat({', '.join(rule_spans)})), span -> struct(span.kind, span.start, span.end))"
    return keyed_df.selectExpr("doc.doc_id", f"{spans} AS spans")


def _find_candidate_docs(
    docs: DataFrame, index: DataFrame | None, queries: dict[int, Query]
) -> DataFrame:
    """Return the documents that match at least one trigram query, with a Boolean column per query.

    Postings are grouped by document rather than by trigram, so a very common trigram doesn't become a hot key.
    """
    trigrams = set().union(*(query.trigrams for query in queries.values()))
    postings = (
        build_trigram_index(docs, trigrams)
        if index is None
        else index.filter(index.trigram.isin(sorted(trigrams)))
    )
    flags = {
        f"admitted_{rule_id}": query.sql("present")
        for rule_id, query in queries.items()
    }
    doc_trigrams_df = postings.groupBy("doc").agg(
        *aliased_columns(present="collect_set(trigram)")
    )
    return doc_trigrams_df.select("doc", *aliased_columns(**flags)).filter(
        " OR ".join(flags)
    )


def _match_spans(rule_id: int, rule: Rule) -> str:
    """Build SQL for a rule's match spans. Offsets are prefix sums of the lengths of matches and the gaps between."""
    pattern = quoted(rule.pattern)
    span = f"struct(ends[i] - length(match) AS start, {rule_id} AS rule, {quoted(rule.kind)} AS kind, ends[i] AS end)"
    valid_spans = let(
        f"filter(transform(matches, (match, i) -> {span}), (span, i) -> length(secrets[i]) >= {rule.min_length})",
        secrets=(
            f"regexp_extract_all(text, {pattern}, {rule.group})"
            if rule.group
            else "matches"
        ),
        gaps=f"split(text, {pattern})",
        ends=prefix_sums(
            "transform(matches, (match, i) -> length(gaps[i]) + length(match))"
        ),
    )
    return let(
        f"IF(size(matches) > 0, {valid_spans}, array())",
        matches=f"regexp_extract_all(text, {pattern}, 0)",
    )

"""Format-preserving pseudonymisation of PII using a keyed Feistel permutation.

A card number maps to another Luhn-valid card number, a date to another date in the same format, and so on. For a
given key the mapping is deterministic and one-to-one across all documents and runs. It needs no lookup table and no
shuffle.
"""

import hashlib

from pyspark.sql import DataFrame

from signalyard.llm.expressions import let, quoted
from signalyard.llm.pii_formats import DIGITS, FORMATS, KINDS

_FEISTEL_ROUNDS = 10
# A match must not be part of a word, a decimal fraction or a longer dotted number.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
# Every value has a digit or @ in or just after its first word, so ordinary words can skip the per-format patterns.
_PREFILTER_LOOKAHEAD = r"(?=[A-Za-z._%+-]{0,64}+[ (]?[\d@])"
_PII_PATTERN = quoted(
    f"{_LEFT_BOUNDARY}{_PREFILTER_LOOKAHEAD}(?:{'|'.join(fmt.pattern for fmt in FORMATS)}){_RIGHT_BOUNDARY}"
)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms.

    Returns one row per input row with ``doc_id``, the rewritten ``text`` and an ``n_<kind>`` count for each kind in
    ``pii_formats``. Matches that fail validation, such as a wrong check digit or February 30, are left unchanged. As
    with any permutation, a value may occasionally map to itself.

    Null text stays null and has zero counts. IDs are passed through and may be null or duplicated. A digest of ``key``
    is embedded in the query plan, so treat plans and event logs as being as sensitive as the key itself.
    """
    return _rewrite_pii(docs, key, forward=True)


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key. The output schema is the same."""
    return _rewrite_pii(docs, key, forward=False)


def _rewrite_pii(docs: DataFrame, key: str, forward: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    text_parts = f"zip_with(split(text, {_PII_PATTERN}), found, (gap, one) -> concat_ws('', gap, one.written))"
    rewrite_sql = let(
        f"array(struct(IF(size(found) = 0, text, array_join({text_parts}, '')) AS rewritten, found.kind AS kinds))",
        candidates=f"IF(text RLIKE '[0-9@]', regexp_extract_all(text, {_PII_PATTERN}, 0), array())",
        found=f"transform(candidates, value -> {_replacement(key, forward)})",
    )
    counts = (
        f"bigint(size(filter(kinds, kind -> kind = '{kind}'))) AS n_{kind}"
        for kind in KINDS
    )
    return docs.selectExpr("doc_id", f"inline({rewrite_sql})").selectExpr(
        "doc_id", "rewritten AS text", *counts
    )


def _replacement(key: str, forward: bool) -> str:
    """Build SQL for a struct holding the ``kind`` of the matched ``value`` and its replacement text, ``written``.

    An invalid value has a null kind and is left unchanged.
    """

    def case_by_format(expressions: list[str]) -> str:
        return f"CASE format {' '.join(f'WHEN {format_id} THEN {sql}' for format_id, sql in enumerate(expressions))} END"

    detection_clauses = " ".join(
        f"WHEN value RLIKE {quoted(f'^(?:{fmt.pattern})$')} THEN IF({fmt.valid}, {format_id}, NULL)"
        for format_id, fmt in enumerate(FORMATS)
    )
    pseudonym = let(
        case_by_format([fmt.rebuilt for fmt in FORMATS]),
        places=case_by_format([fmt.places for fmt in FORMATS]),
        radices=case_by_format([fmt.radices for fmt in FORMATS]),
        permuted=_feistel_permute(key, forward),
    )
    return let(
        f"struct(kind AS kind, IF(kind IS NULL, value, {pseudonym}) AS written)",
        digits=DIGITS,
        format=f"CASE {detection_clauses} END",
        kind=case_by_format([quoted(fmt.kind) for fmt in FORMATS]),
    )


def _feistel_permute(key: str, forward: bool) -> str:
    """Build SQL that permutes ``places`` within their ``radices``, using a different permutation for each ``kind``.

    The even and odd positions form the two Feistel halves. Each round adds an offset to every element of one half,
    derived with SHA-256 from the key and the other half. Subtracting the offsets in reverse round order inverts it.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    other_half = "array_join(filter(state, (other, j) -> j % 2 != round % 2), ',')"
    message = f"concat_ws(':', '{key_digest}', kind, array_join(radices, ','), round, i, {other_half})"
    offset = f"bigint(conv(left(sha2({message}, 256), 15), 16, 10))"
    shifted = f"int(pmod(place {'+' if forward else '-'} {offset}, radices[i]))"
    rounds = (
        f"sequence(1, {_FEISTEL_ROUNDS})"
        if forward
        else f"sequence({_FEISTEL_ROUNDS}, 1)"
    )
    round_sql = (
        f"transform(state, (place, i) -> IF(i % 2 = round % 2, {shifted}, place))"
    )
    return f"aggregate({rounds}, places, (state, round) -> {round_sql})"

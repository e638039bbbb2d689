"""SQL expression helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

# Join and sort key for documents: ordered by id with nulls last, then by a hash of the text.
# Struct comparison is null-safe on fields, so joining on this key drops no rows. The cast matches the key's type
# after materialization, so operations downstream of such a join can reuse its partitioning.
DOC_KEY = "CAST(struct(doc_id IS NULL, doc_id, xxhash64(text)) AS struct<unnamed: boolean, doc_id: bigint, version: bigint>)"

# ``text`` with only A-Z lower-cased. For ASCII text, ``lower`` is equivalent to ``translate`` and much faster.
ASCII_LOWERED = f"IF(length(text) = octet_length(text), lower(text), translate(text, '{ascii_uppercase}', '{ascii_lowercase}'))"


def let(body: str, /, **bindings: str) -> str:
    """Wrap the SQL ``body`` in let-bindings that are evaluated once. Each binding can reference earlier ones.

    A plain column is not enough: the optimizer may inline its expression into a lambda, which evaluates it per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def index_range(count: str) -> str:
    """Return SQL for the array 0, 1, ..., ``count`` - 1, which is empty if ``count`` is not positive."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def prefix_sums(array_sql: str) -> str:
    """Return SQL for the inclusive prefix sums of a non-empty array, computed in O(n log n) by doubling the stride."""
    strides_sql = (
        "transform(sequence(0, int(log2(size(addends)))), step -> shiftleft(1, step))"
    )
    scan_step_sql = "transform(sums, (total, place) -> total + IF(place >= stride, sums[place - stride], 0))"
    return let(
        f"aggregate({strides_sql}, addends, (sums, stride) -> {scan_step_sql})",
        addends=array_sql,
    )

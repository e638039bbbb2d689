"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each run of consecutive k-grams, only the one with the minimum hash is kept as a fingerprint. A run spans one
benchmark window, so a document containing that window selects the same k-gram as the benchmark, and no occurrence is
missed. Documents are joined to the benchmark on fingerprints, and each match is extended to its candidate windows,
which are then verified word for word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.llm.expressions import ASCII_LOWERED, let
from signalyard.llm.frames import wrap_with_doc_key
from signalyard.storage.scratch import materialize, materialize_with_metrics

_WORDS = rf"array_remove(split(coalesce({ASCII_LOWERED}, ''), r'[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), '')"
_POSITION_MASK = (1 << 31) - 1


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is ``window_size``
    consecutive words of a benchmark item (``item_id``, ``text``); a shorter item is one window. A document word is a
    hit if it lies in an occurrence of a window; ``spans`` are the ranges of hits, zero-based and end-exclusive. A
    document with hits is contaminated if they make up at least ``min_hit_percent`` percent of its words.

    Up to ``max_broadcast_rows`` distinct benchmark fingerprints are broadcast, so the corpus is scanned once and only
    its matches are shuffled. Larger benchmarks use a shuffle join.

    Null text is treated as empty in both inputs. Items with a null id produce hits but are omitted from ``item_ids``.
    Duplicate items count once, and duplicate documents each get an identical row.
    """
    return _compute_overlap(
        docs, benchmark, window_size, min_hit_percent, max_broadcast_rows
    ).drop("doc")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``compute_benchmark_overlap`` flags as contaminated."""
    overlap_df = _compute_overlap(
        docs, benchmark, window_size, min_hit_percent, max_broadcast_rows
    )
    contaminated_keys = materialize(overlap_df.filter("contaminated").select("doc"))
    return (
        wrap_with_doc_key(docs)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    min_hit_percent: int,
    max_broadcast_rows: int,
) -> DataFrame:
    windows, stats = materialize_with_metrics(
        _benchmark_windows(benchmark, window_size),
        guarantees="collect_set(guarantee)",
        grams="count(DISTINCT gram)",
    )
    index = windows.groupBy("gram").agg(
        *aliased_columns(alignments="collect_set(struct(lead, length))")
    )
    if stats["grams"] <= max_broadcast_rows:
        index = F.broadcast(index)
    candidates = materialize(
        _probe_index(
            wrap_with_doc_key(docs),
            index,
            sorted(stats["guarantees"]) or [window_size],
            window_size,
        )
    )

    occurrences = candidates.selectExpr("doc", "inline(extensions)").join(
        windows.select("passage", "item_id"), "passage"
    )
    matches_by_doc = occurrences.groupBy("doc").agg(
        *aliased_columns(
            extents="collect_set(struct(start, end))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    hit_positions_sql = "sort_array(array_distinct(flatten(transform(extents, e -> sequence(e.start, e.end - 1)))))"
    hits = with_sql_columns(matches_by_doc, hit=hit_positions_sql).selectExpr(
        "doc",
        "item_ids",
        "size(hit) AS n_hit",
        f"{_consecutive_ranges('hit')} AS spans",
    )
    doc_lengths = candidates.filter("is_first").select("doc", "n_words")
    return doc_lengths.join(hits, "doc", "left").selectExpr(
        "doc.doc_id",
        "bigint(n_words) AS n_words",
        "bigint(coalesce(n_hit, 0)) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        f"coalesce(100L * n_hit >= {min_hit_percent}L * n_words, false) AS contaminated",
        "doc",
    )


def _winnowing_sql(guarantee: int) -> str:
    """Return SQL for the ``k``, ``run`` and ``hashes`` of ``words`` that detect any shared span of ``guarantee`` words.

    k is a power of two, so each pass over the array can double the gram length. A gram's position is packed into the
    low bits of its hash, so the minimum also gives its position and ties resolve to the leftmost gram.
    """
    log2_k = ((2 * guarantee + 1) // 3).bit_length() - 1
    hash_passes = [
        f"xxhash64(gram, get(grams, i + {1 << step}))" for step in range(log2_k)
    ] or ["xxhash64(gram)"]
    hash_passes[-1] += f" & {~_POSITION_MASK}L | i"
    hashes_sql = "words"
    for pass_sql in hash_passes:
        hashes_sql = let(f"transform(grams, (gram, i) -> {pass_sql})", grams=hashes_sql)
    return f"struct({1 << log2_k} AS k, {guarantee - (1 << log2_k) + 1} AS run, {hashes_sql} AS hashes)"


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's windows: the ``passage``, its ``length``, its fingerprint ``gram`` and that gram's offset ``lead``.

    A short item is fingerprinted on a prefix whose length is a power of two, so documents only need to be winnowed
    at a few scales.
    """
    guarantees = [
        window_size,
        *(1 << bits for bits in reversed(range((window_size - 1).bit_length()))),
    ]
    scale_cases = (
        f"WHEN size(words) >= {g} THEN struct({g} AS guarantee, {_winnowing_sql(g)} AS scale)"
        for g in guarantees
    )
    items = benchmark.selectExpr("item_id", f"{_WORDS} AS words").filter(
        "size(words) > 0"
    )
    sliding_windows_sql = f"transform(sequence(1, greatest(size(words) - {window_size} + 1, 1)), i -> slice(words, i, {window_size}))"
    windows = items.selectExpr("item_id", f"explode({sliding_windows_sql}) AS words")
    hashed_df = windows.selectExpr(
        "*", f"inline(array(CASE {' '.join(scale_cases)} END))"
    )
    fingerprints = with_sql_columns(
        hashed_df,
        lead=f"int(array_min(slice(scale.hashes, 1, scale.run)) & {_POSITION_MASK})",
    )
    return fingerprints.selectExpr(
        "item_id",
        "array_join(words, ' ') AS passage",
        "size(words) AS length",
        "guarantee",
        "lead",
        "xxhash64(slice(words, lead + 1, scale.k)) AS gram",
    ).distinct()


def _winnow_fingerprints(docs: DataFrame, guarantees: list[int]) -> DataFrame:
    """Return the ``start`` and ``k`` of each run's minimum-hash gram; ``start`` is null if the text is too short.

    After the first run, a minimum is emitted only if it just entered the run or a smaller hash just left it.
    """
    tokenised_df = docs.selectExpr("doc", f"{_WORDS} AS words")
    hashed_df = tokenised_df.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(_winnowing_sql, guarantees))})) AS (scale_no, scale)",
    )
    last_start_sql = "size(words) - k - run + 1"
    runs = hashed_df.select("doc", "words", "scale_no", "scale.*").selectExpr(
        "*",
        f"explode_outer(IF({last_start_sql} >= 0, sequence(0, {last_start_sql}), NULL)) AS i",
    )
    min_hash_sql = "array_min(slice(hashes, i + 1, run))"
    return runs.filter(
        f"coalesce(i, 0) = 0 OR least(hashes[i - 1], hashes[i + run - 1]) <= {min_hash_sql}"
    ).selectExpr(
        "doc",
        "words",
        "k",
        f"int({min_hash_sql} & {_POSITION_MASK}) AS start",
        "scale_no + coalesce(i, 0) = 0 AS is_first",
    )


def _probe_index(
    docs: DataFrame, index: DataFrame, guarantees: list[int], window_size: int
) -> DataFrame:
    """Return matching fingerprints with their ``extensions``, plus each document's first row for its word count."""
    fingerprints = _winnow_fingerprints(docs, guarantees).selectExpr(
        "doc",
        "size(words) AS n_words",
        "is_first",
        "start",
        "xxhash64(slice(words, start + 1, k)) AS gram",
        f"slice(words, greatest(start - {window_size}, 0) + 1, {2 * window_size}) AS context",
    )
    extension_sql = f"""struct(
        start - a.lead AS start,
        start - a.lead + a.length AS end,
        array_join(slice(context, least(start, {window_size}) - a.lead + 1, a.length), ' ') AS passage)"""
    valid_alignments_sql = (
        "filter(alignments, a -> start - a.lead BETWEEN 0 AND n_words - a.length)"
    )
    return (
        fingerprints.join(index, "gram", "left")
        .filter("is_first OR alignments IS NOT NULL")
        .selectExpr(
            "doc",
            "n_words",
            "is_first",
            f"transform({valid_alignments_sql}, a -> {extension_sql}) AS extensions",
        )
    )


def _consecutive_ranges(sorted_array: str) -> str:
    """Return SQL for the ranges of consecutive integers in a sorted array, as ``start`` and exclusive ``end``."""
    starts_sql = (
        f"filter({sorted_array}, (n, i) -> NOT get({sorted_array}, i - 1) <=> n - 1)"
    )
    ends_sql = (
        f"filter({sorted_array}, (n, i) -> NOT get({sorted_array}, i + 1) <=> n + 1)"
    )
    return f"zip_with({starts_sql}, {ends_sql}, (first, last) -> struct(first AS start, last + 1 AS end))"

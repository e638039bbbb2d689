"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a token set, sorted by ascending frequency. Similar lines differ in only a few tokens, and
each differing token separates at most one pair of adjacent shared tokens, so both prefixes must have an adjacent pair
in common. These token pairs are the join key, since they stay selective even in a corpus where every individual token
is frequent. Length, positional and bitmap filters prune the candidates (Xiao, Wang, Lin and Yu, 2008; Sandes, Teodoro
and Melo, 2020), which are then verified using the Jaccard similarity of the actual tokens.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.llm.expressions import let
from signalyard.llm.frames import wrap_with_doc_key, run_and_materialize
from signalyard.operators.ordered import top_n_per_key
from signalyard.session import default_settings
from signalyard.storage.scratch import BROADCAST_ROWS, materialize

_LINES = r"split(text, '\n')"
# Splitting on a single character is five times as fast as on a regex, so only use a regex for lines that need one.
# Detect those lines on their binary form, which Spark searches much faster than a string.
_HAS_OTHER_WHITESPACE = " OR ".join(
    f"contains(binary(line), X'{ord(space):02X}')" for space in "\t\v\f\r"
)
_RAW_TOKENS = (
    rf"split(IF({_HAS_OTHER_WHITESPACE}, regexp_replace(line, r'\s', ' '), line), ' ')"
)
_TOKENS = f"array_remove({_RAW_TOKENS}, '')"
_HAS_TOKEN = r"(ascii(line) > 32 OR line RLIKE r'\S')"
_BIT_MASKS = f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(64))})"
# The first pass tries this many earliest and this many shortest lines per bucket (the lines sharing a token pair).
_FIRST_PASS_PARTNERS = 6
# Buckets above this size rarely form by chance. Their lines tend to be near matches, so pruning needs a wide bitmap.
_LARGE_BUCKET_SIZE = 16
_WIDE_BITMAP_WORDS = 8
# Hash slots per shuffle partition for hot pair detection. A non-hot pair has at most two slots' worth of postings.
_SLOTS_PER_PARTITION = 16
_REMOVAL_STRUCT = "struct(line_no, match_doc_id, match_line_no, jaccard)"
# Scratch tables hold mostly hashes and IDs, for which Parquet would build a dictionary only to fall back to plain encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class _JaccardThreshold:
    """Bounds and filters for a Jaccard threshold of ``shared / whole``, using integer arithmetic."""

    shared: int
    whole: int

    def reached(self, overlap: str, sizes: str) -> str:
        """Return a SQL predicate for whether ``overlap`` meets the threshold for two sets of total size ``sizes``."""
        return (
            f"({overlap}) * {self.shared + self.whole}L >= ({sizes}) * {self.shared}L"
        )

    def prefix_length(self, size: str) -> str:
        """Return SQL for the number of prefix pairs to index for a line with ``size`` tokens.

        A token unique to this line breaks one pair and shifts the rest; one unique to the other line only breaks one.
        """
        max_own_tokens = f"({size} * {self.whole - self.shared}L DIV {self.whole})"
        max_other_tokens = (
            f"(({size} - {max_own_tokens}) * {self.whole}L DIV {self.shared} - {size})"
        )
        return f"int(2 * {max_own_tokens} + {max_other_tokens} + 1)"

    @property
    def possible_by_position(self) -> str:
        """SQL length and positional filter: whether two postings can be the first pair shared by similar lines."""
        max_prefix_overlap = (
            "least(x_position, y_position, (x_position + y_position) DIV 3)"
        )
        positional_bound = (
            f"{max_prefix_overlap} + least(x_size - x_position, y_size - y_position)"
        )
        return self.reached(
            f"least(x_size, y_size, {positional_bound})", "x_size + y_size"
        )

    def by_bitmap(self, candidates: DataFrame, words: int) -> DataFrame:
        """Filter candidates by parity bitmap. The Hamming ``distance`` is a lower bound on the differing tokens."""
        distance = " + ".join(f"bit_count(x_bits{i} ^ y_bits{i})" for i in range(words))
        can_match = self.reached(
            "(x_size + y_size - distance) DIV 2", "x_size + y_size"
        )
        return with_sql_columns(candidates, distance=distance).filter(can_match)


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_slots: int = 1 << 16
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed`` for each input row.

    A line is removed if its Jaccard similarity to any earlier line, removed or not, is at least ``threshold``. Lines
    are split on line feeds and ordered by ``doc_id``, then by position; tokens are split on ASCII whitespace.
    ``removed`` lists each removed ``line_no`` (zero-based) with one matching earlier line and their similarity.

    Token frequencies are counted across the corpus in ``rarity_slots`` hash slots, ideally a power of two. This bounds
    the data sent to tasks and only affects performance: the filters are exact under any consistent token ordering.

    Lines with no tokens are kept, and null texts stay null. Documents with a null ID sort last, and different texts
    with the same ID are ordered by hash. Duplicate rows are treated as one document and get the same result.
    """
    return _with_deduplicated_text(docs, threshold, rarity_slots).selectExpr(
        "doc.doc_id",
        "remainder AS text",
        "n_lines",
        "bigint(size(removed)) AS n_removed",
        "removed",
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_slots: int = 1 << 16
) -> DataFrame:
    """Return ``docs`` with the texts from ``deduplicate_lines``, dropping documents that had all tokens removed."""
    retained = _with_deduplicated_text(docs, threshold, rarity_slots).filter(
        "size(removed) = 0 OR size(removed) < n_lines"
    )
    return retained.select(
        F.col("row").withField("text", F.col("remainder")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(
    docs: DataFrame, threshold: float, rarity_slots: int
) -> DataFrame:
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not Fraction(2, 3) < ratio <= 1:
        raise ValueError("the threshold must be above 2/3 and at most 1")
    jaccard = _JaccardThreshold(ratio.numerator, ratio.denominator)
    documents = wrap_with_doc_key(docs)
    with default_settings(docs.sparkSession, _NO_DICTIONARY_ENCODING):
        removals = run_and_materialize(
            docs.sparkSession,
            lambda: _find_duplicate_lines(documents.drop("row"), jaccard, rarity_slots),
        )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed.line_no), i -> lines[i])"
    return with_sql_columns(
        with_sql_columns(
            documents.drop("text").join(removals.hint("shuffle_hash"), "doc", "left"),
            text="row.text",
        ),
        remainder=f"IF(size(removed) > 0, array_join({let(retained_lines, lines=_LINES)}, '\\n'), text)",
        n_lines="bigint(coalesce(n_lines, 0))",
        removed="coalesce(removed, array())",
    )


def _find_duplicate_lines(
    documents: DataFrame, jaccard: _JaccardThreshold, rarity_slots: int
) -> DataFrame:
    """Return ``n_lines`` and the ``removed`` lines for each ``doc`` with non-null text.

    Only the first occurrence of identical lines enters the similarity join.
    """
    exact_duplicates = run_and_materialize(
        documents.sparkSession,
        lambda: _find_exact_duplicates(_assign_line_ids(documents)),
    )
    skipped = exact_duplicates.selectExpr(
        "doc", "first_id", "removed.line_no AS skipped"
    )
    unique_lines = documents.join(skipped.hint("shuffle_hash"), "doc").selectExpr(
        "first_id",
        _explode_lines_at("array_except(sequence(0, size(lines) - 1), skipped)"),
    )
    sketches = materialize(
        _build_sketches(
            unique_lines.filter(_HAS_TOKEN),
            _compute_frequency_levels(documents, rarity_slots),
            jaccard,
        )
    )
    near_duplicates = _find_near_duplicates(
        sketches, exact_duplicates.select("first_id", "doc"), documents, jaccard
    )
    all_duplicates = _with_removals(
        exact_duplicates.withColumnRenamed("removed", "exact"), near_duplicates
    )
    return all_duplicates.selectExpr(
        "doc", "n_lines", "sort_array(concat(exact, removed)) AS removed"
    )


def _assign_line_ids(documents: DataFrame) -> DataFrame:
    """Return each ``doc`` with its first line's ID (``first_id``) and the 96-bit ``hashes`` of its non-blank lines.

    A ``line_id`` is ``first_id + line_no`` and increases with line order. These IDs can be compared, joined and
    aggregated with ``min`` without sorting structs.
    """
    hashes = f"transform({_LINES}, line -> IF({_HAS_TOKEN}, struct(xxhash64(line) digest, crc32(line) crc), NULL))"
    hashed = documents.filter("text IS NOT NULL").selectExpr(
        "doc.*", f"{hashes} AS hashes"
    )
    ordered = hashed.dropDuplicates(["version", "doc_id", "unnamed"]).orderBy(
        F.asc_nulls_last("doc_id"), "version"
    )
    lines = ordered.selectExpr("*", "posexplode(hashes) AS (line_no, hashed)")
    first_lines = with_sql_columns(
        lines, first_id="monotonically_increasing_id()"
    ).filter("line_no = 0")
    return materialize(
        first_lines.selectExpr(
            "first_id", "struct(unnamed, doc_id, version) AS doc", "hashes"
        )
    )


def _find_exact_duplicates(indexed_docs: DataFrame) -> DataFrame:
    """Return ``first_id``, ``n_lines`` and the exact duplicates of earlier lines (``removed``) for each ``doc``.

    The aggregate is materialized before it is joined back; otherwise Spark does not split a skewed key's rows.
    """
    lines = indexed_docs.selectExpr(
        "first_id", "doc.doc_id", "posexplode(hashes) AS (line_no, hashed)"
    )
    non_blank_lines = lines.filter("hashed IS NOT NULL").selectExpr(
        "first_id + line_no AS line_id", "doc_id", "line_no", "hashed.*"
    )
    groups = non_blank_lines.groupBy("digest", "crc").agg(
        *aliased_columns(
            count="count(*)",
            origin="min(line_id)",
            match_doc_id="min_by(doc_id, line_id)",
            match_line_no="min_by(line_no, line_id)",
        )
    )
    first_occurrences = with_sql_columns(
        materialize(groups.filter("count > 1").drop("count")), jaccard="1D"
    )
    duplicates = non_blank_lines.join(
        first_occurrences.hint("shuffle_hash"), ["digest", "crc"]
    ).filter("origin < line_id")
    line_counts = indexed_docs.selectExpr(
        "first_id", "doc", "size(array_compact(hashes.digest)) AS n_lines"
    )
    return _with_removals(line_counts, duplicates)


def _with_removals(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Group the matched ``lines`` by document and add them to ``documents`` as the ``removed`` array."""
    removal_rows = lines.selectExpr(
        "line_id - line_no AS first_id", f"{_REMOVAL_STRUCT} AS removal"
    )
    removals = (
        removal_rows.repartition("first_id")
        .groupBy("first_id")
        .agg(*aliased_columns(removed="collect_list(removal)"))
    )
    joined = documents.join(removals.hint("shuffle_hash"), "first_id", "left")
    return with_sql_columns(joined, removed="coalesce(removed, array())")


def _explode_lines_at(line_numbers: str) -> str:
    """Return SQL that explodes ``line_numbers`` into (``line_no``, ``line``) rows, splitting the text only once."""
    return f"inline({let(f'transform({line_numbers}, i -> struct(i AS line_no, lines[i] AS line))', lines=_LINES)})"


def _compute_frequency_levels(documents: DataFrame, slots: int) -> list[int]:
    """Return the log-scaled token frequency of each hash slot, as an integer below 128.

    Splits on a single character for speed, so the few tokens separated by other whitespace are miscounted.
    """
    tokens = documents.selectExpr(
        r"explode(split(replace(text, '\n', ' '), ' ')) AS token"
    )
    counts = tokens.groupBy(
        *aliased_columns(slot=f"int(xxhash64(token) & {slots - 1}L)")
    ).count()
    levels = dict(counts.selectExpr("slot", "int(2 * log2(count))").collect())
    return [levels.get(slot, 0) for slot in range(slots)]


def _build_sketches(
    lines: DataFrame, levels: list[int], jaccard: _JaccardThreshold
) -> DataFrame:
    """Build a sketch of each line: its ``line_id``, token set ``size``, parity ``bitmap`` and ``rarest`` tokens."""
    level_lookup = f"CAST(split('{','.join(map(str, levels))}', ',') AS array<bigint>)"

    def build_sort_key(token_hash: str) -> str:
        return f"shiftleft(coalesce({level_lookup}[{token_hash} & {len(levels) - 1}L], 0L), 56) | shiftrightunsigned({token_hash}, 8)"

    sort_keys = f"transform(transform({_RAW_TOKENS}, piece -> xxhash64(piece)), hash -> {build_sort_key('hash')})"
    empty_token_key = build_sort_key("xxhash64('')")
    # A generator separates the sort from the lambdas, and the keys are non-nullable, so the sort runs on primitives.
    keyed = lines.selectExpr(
        "first_id + line_no AS line_id",
        "line_no",
        f"explode(array({sort_keys})) AS keys",
    )
    return with_sql_columns(
        keyed,
        tokens=f"sort_array(array_distinct(array_remove(keys, {empty_token_key})))",
    ).selectExpr(
        "line_id",
        "line_no",
        "size(tokens) AS size",
        f"{_parity_bitmap_word('tokens')} AS bitmap",
        f"slice(tokens, 1, {jaccard.prefix_length('size(tokens)')} + 1) AS rarest",
    )


def _build_prefix_postings(
    sketches: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return a posting for each ``pair`` of adjacent tokens in a line's prefix, with its ``position``.

    A line's last token is paired with null.
    """
    with_prefix_length = with_sql_columns(
        sketches, prefix_length=jaccard.prefix_length("size")
    )
    tokens = with_prefix_length.selectExpr(
        "*", "posexplode(rarest) AS (position, token)"
    ).filter("position < prefix_length")
    return tokens.selectExpr(
        "line_id",
        "size",
        "position",
        "xxhash64(token, get(rarest, position + 1)) AS pair",
    )


def _parity_bitmap_word(hashes: str) -> str:
    """Return SQL for a 64-bit parity bitmap in which each of the distinct ``hashes`` flips one bit."""
    return f"aggregate({hashes}, 0L, (bits, hash) -> bits ^ {_BIT_MASKS}[hash & 63L])"


def _find_near_duplicates(
    sketches: DataFrame,
    doc_offsets: DataFrame,
    documents: DataFrame,
    jaccard: _JaccardThreshold,
) -> DataFrame:
    """Return each line that is a near duplicate of an earlier line, along with that match.

    One match per line is enough. The first pass therefore pairs each line only with the few earliest lines in its
    bucket and the few shortest, which have the fewest unique tokens, and verifies only the most likely candidate. This
    resolves a cluster of near duplicates in linear time. The second pass compares the unmatched lines with the rest of
    their buckets.
    """
    shared_postings = materialize(
        _find_shared_postings(_build_prefix_postings(sketches, jaccard), jaccard)
    )
    candidate_sketches = materialize(
        _filter_candidate_lines(shared_postings, sketches.drop("rarest")).distinct()
    )
    small_bucket_candidates = materialize(
        _find_small_bucket_candidates(
            shared_postings.filter("origin IS NOT NULL"), candidate_sketches, jaccard
        )
    )
    large_bucket_postings = shared_postings.filter("origin IS NULL")
    candidate_lines = _filter_candidate_lines(
        small_bucket_candidates.unionByName(
            large_bucket_postings, allowMissingColumns=True
        ),
        candidate_sketches,
    )
    texts = materialize(_lookup_line_texts(candidate_lines, doc_offsets, documents))

    members = materialize(_large_bucket_members(large_bucket_postings, texts))
    large_bucket_candidates = _find_candidate_pairs(
        members, materialize(_select_first_pass_partners(members)), jaccard
    ).distinct()
    first_pass = (
        small_bucket_candidates.filter("tried_first")
        .drop("tried_first")
        .unionByName(large_bucket_candidates)
    )
    best_candidates = first_pass.groupBy("line_id").agg(
        *aliased_columns(origin="min(struct(distance, origin)).origin")
    )
    first_pass_matches = materialize(_verified(best_candidates, texts, jaccard))

    matched_ids = first_pass_matches.select("line_id").hint("shuffle_hash")
    unmatched_members = members.join(matched_ids, "line_id", "left_anti")
    second_pass = small_bucket_candidates.join(
        matched_ids, "line_id", "left_anti"
    ).drop("tried_first")
    second_pass = second_pass.unionByName(
        _find_candidate_pairs(unmatched_members, members, jaccard)
    )
    return first_pass_matches.unionByName(
        _verified(second_pass.select("line_id", "origin").distinct(), texts, jaccard)
    )


def _find_shared_postings(entries: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Find lines that share a token pair using a single shuffle of the postings, which hot pairs bypass.

    In small buckets, a line gets one row per earlier ``origin`` that passes the length and positional filters.
    In large buckets, pairing is deferred and a line gets one row per ``pair``, with its ``size`` and ``position``.
    """
    hot_pairs = F.broadcast(_find_hot_pairs(entries))
    # Each column of a shuffled row takes eight bytes, so pack two integers into one column.
    packed = entries.join(hot_pairs, "pair", "left_anti").selectExpr(
        "pair", "line_id", "shiftleft(bigint(size), 32) | position AS packed"
    )
    postings = with_sql_columns(
        with_sql_columns(packed, count="count(*) OVER (PARTITION BY pair)").filter(
            "count > 1"
        ),
        x_size="shiftright(packed, 32)",
        x_position=f"packed & {(1 << 32) - 1}L",
    )
    partner = f"IF(count <= {_LARGE_BUCKET_SIZE}, struct(line_id origin, x_size y_size, x_position y_position), NULL)"
    grouped = with_sql_columns(
        postings, few=f"collect_list({partner}) OVER (PARTITION BY pair)"
    )
    rank_by_id = "size(filter(few, other -> other.origin < origin))"
    rank_by_size = "size(filter(few, other -> other.y_size < y_size OR (other.y_size = y_size AND other.origin < origin)))"
    candidates = (
        grouped.selectExpr("*", "inline_outer(few)")
        .filter(
            f"origin IS NULL OR (origin < line_id AND {jaccard.possible_by_position})"
        )
        .selectExpr(
            "line_id",
            "origin",
            f"count <= {_FIRST_PASS_PARTNERS} OR {rank_by_id} < {_FIRST_PASS_PARTNERS} OR {rank_by_size} < {_FIRST_PASS_PARTNERS} AS tried_first",
            "IF(origin IS NULL, pair, NULL) AS pair",
            "IF(origin IS NULL, int(x_size), NULL) AS size",
            "IF(origin IS NULL, int(x_position), NULL) AS position",
        )
    )
    return candidates.distinct().unionByName(
        entries.join(hot_pairs, "pair"), allowMissingColumns=True
    )


def _find_hot_pairs(entries: DataFrame) -> DataFrame:
    """Return the skewed ``pair`` keys whose buckets could overload a task.

    Postings are first counted by hash slot, then by pair only in slots holding over twice the average. There are
    always fewer hot pairs than slots, regardless of the corpus.
    """
    slots = _SLOTS_PER_PARTITION * int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_slot = with_sql_columns(entries, slot=f"pmod(pair, {slots})")
    slot_counts = dict(with_slot.groupBy("slot").count().collect())
    average = max(sum(slot_counts.values()) // slots, _LARGE_BUCKET_SIZE)
    skewed_postings = with_slot.filter(
        F.col("slot").isin(
            [slot for slot, count in slot_counts.items() if count > 2 * average]
        )
    )
    return materialize(
        skewed_postings.groupBy("pair")
        .count()
        .filter(f"count > {average}")
        .select("pair")
    )


def _filter_candidate_lines(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``lines`` referenced by any candidate's ``line_id`` or ``origin``."""
    ids = (
        candidates.selectExpr("explode(array(line_id, origin)) AS line_id")
        .dropna()
        .distinct()
    )
    return lines.join(ids.hint("shuffle_hash"), "line_id")


def _large_bucket_members(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the line's wide parity bitmap to each large-bucket posting."""
    tokens = _filter_candidate_lines(postings, texts).selectExpr(
        "line_id", f"explode(array_distinct({_TOKENS})) AS token"
    )
    token_bits = with_sql_columns(
        with_sql_columns(tokens, hash="xxhash64(token)"),
        word=f"shiftright(hash, 6) & {_WIDE_BITMAP_WORDS - 1}L",
        bit="shiftleft(1L, int(hash & 63L))",
    )
    words = {
        f"bits{i}": f"bit_xor(IF(word = {i}, bit, 0L))"
        for i in range(_WIDE_BITMAP_WORDS)
    }
    bitmaps = token_bits.groupBy("line_id").agg(*aliased_columns(**words))
    return postings.join(bitmaps.hint("shuffle_hash"), "line_id").select(
        "pair", "line_id", "size", "position", *words
    )


def _select_first_pass_partners(members: DataFrame) -> DataFrame:
    """Select the few earliest and the few shortest members of each bucket."""
    orderings = ("line_id", "size, line_id")
    earliest, shortest = (
        top_n_per_key(members, ["pair"], order_by, _FIRST_PASS_PARTNERS, "rank")
        for order_by in orderings
    )
    return earliest.union(shortest).drop("rank")


def _prepare_join_side(rows: DataFrame, side: str) -> DataFrame:
    """Prefix every column except ``pair`` with ``side``.

    Columns stay flat so that the join's inner loop does not have to unpack structs or arrays.
    """
    return rows.withColumnsRenamed(
        {name: f"{side}_{name}" for name in rows.columns if name != "pair"}
    )


def _find_candidate_pairs(
    members: DataFrame, partners: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Join members to earlier partners on ``pair`` and apply the length, positional and bitmap filters."""
    candidates = (
        _prepare_join_side(members, "x")
        .join(_prepare_join_side(partners, "y"), "pair")
        .filter("y_line_id < x_line_id")
    )
    filtered = jaccard.by_bitmap(
        candidates.filter(jaccard.possible_by_position), _WIDE_BITMAP_WORDS
    )
    return filtered.selectExpr(
        "x_line_id AS line_id", "y_line_id AS origin", "distance"
    )


def _find_small_bucket_candidates(
    candidates: DataFrame, sketches: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Apply the bitmap filter to small-bucket candidates.

    Most of these lines share a token pair by chance, so their bitmaps are joined only after the other filters.
    """
    line_pairs = candidates.selectExpr(
        "line_id AS x_line_id", "origin AS y_line_id", "tried_first"
    )
    bitmaps = sketches.selectExpr("line_id", "size", "bitmap AS bits0")
    for side in "xy":
        line_pairs = line_pairs.join(
            _prepare_join_side(bitmaps, side).hint("shuffle_hash"), f"{side}_line_id"
        )
    filtered = jaccard.by_bitmap(line_pairs, words=1)
    return filtered.selectExpr(
        "x_line_id AS line_id", "y_line_id AS origin", "distance", "tried_first"
    )


def _lookup_line_texts(
    lines: DataFrame, doc_offsets: DataFrame, documents: DataFrame
) -> DataFrame:
    """Look up the text of each of the ``lines`` and return it as ``line``.

    ``doc_offsets`` maps each ``first_id`` to its ``doc``. Small lookups are broadcast to avoid shuffling the documents.
    """
    line_keys = materialize(
        lines.selectExpr("line_id - line_no AS first_id", "line_no")
    )
    line_numbers = (
        line_keys.repartition("first_id")
        .groupBy("first_id")
        .agg(*aliased_columns(line_nos="collect_list(line_no)"))
    )
    lookup = doc_offsets.join(line_numbers.hint("shuffle_hash"), "first_id")
    matched_docs = documents.join(
        F.broadcast(lookup) if line_keys.count() <= BROADCAST_ROWS else lookup, "doc"
    )
    texts = matched_docs.selectExpr(
        "first_id", "doc.doc_id", _explode_lines_at("line_nos")
    )
    return texts.selectExpr(
        "first_id + line_no AS line_id", "doc_id", "line_no", "line"
    ).distinct()


def _verified(
    candidates: DataFrame, texts: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and keep the earliest matching ``origin`` for each line.

    Both join sides use every column of ``texts``, so Spark can reuse a single shuffle exchange.
    """
    line_pairs = materialize(
        candidates.selectExpr("line_id AS x_line_id", "origin AS y_line_id")
    )
    text_pairs = (
        line_pairs.hint("shuffle_hash")
        .join(_prepare_join_side(texts, "y"), "y_line_id")
        .join(_prepare_join_side(texts, "x"), "x_line_id")
    )
    # Wrap each set in a generator so it is built once, with codegen, however often the filter references its size.
    token_set = f"explode(array(array_distinct({_TOKENS})))"
    with_x_tokens = with_sql_columns(
        with_sql_columns(text_pairs, line="x_line"), own=token_set
    )
    with_token_sets = with_sql_columns(
        with_sql_columns(with_x_tokens, line="y_line"), others=token_set
    )
    counts = "struct(size(own) + size(others) AS sizes, size(array_union(own, others)) AS either)"
    matches = with_token_sets.selectExpr("*", f"inline(array({counts}))").filter(
        jaccard.reached("sizes - either", "sizes")
    )
    earliest_matches = matches.groupBy("x_line_id", "x_doc_id", "x_line_no").agg(
        *aliased_columns(
            match_doc_id="min_by(y_doc_id, y_line_id)",
            match_line_no="min_by(y_line_no, y_line_id)",
            jaccard="min_by((sizes - either) / either, y_line_id)",
        )
    )
    return earliest_matches.withColumnsRenamed(
        {"x_line_id": "line_id", "x_line_no": "line_no"}
    ).drop("x_doc_id")

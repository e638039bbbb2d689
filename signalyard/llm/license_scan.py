"""Licence detection using the Dice coefficient of word bigrams between document passages and templates."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.llm.expressions import index_range, let, quoted
from signalyard.llm.frames import wrap_with_doc_key
from signalyard.llm.license_templates import TEMPLATES, Template

# Strip copyright statements, because the holder and year vary between copies of a licence.
_TEXT_WITHOUT_COPYRIGHT = r"regexp_replace(text, r'(?im)^[^\p{L}\n]{0,40}copyright (?:\(c\)|©|\d{4})[^.\n]*', '')"
# Accumulator schema for the scan. ``first`` and ``last`` index into ``sentences``; a lower ``best`` is a better match.
_SCAN_STATE_TYPE = """struct<recent: array<struct<bigram: string, first: int, known: boolean>>,
                   best: struct<misfit: double, brevity: int, height: int, first: int, last: int, sizes: int>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``dice`` score and all ``matches`` (best first) for each input row.

    Texts are split at line and sentence boundaries, and a passage is any run of consecutive segments. Passages are
    normalized to lower-case words without copyright statements, then compared with the templates whose bigram count
    allows a coefficient of ``threshold``. Each licence's best passage is reported with its zero-based first and last
    line, unless another licence scores higher on an overlapping passage. Ties are broken by longer passage, then
    alphabetically by identifier, then by earlier passage. A multi-line match includes the copyright statements
    directly above it.

    The licence is null if nothing matches, including for null or empty texts. IDs may be null or duplicated: each row
    is scored on its own text. The templates are broadcast, since they are an in-memory list of known size.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not templates or not 0 < ratio <= 1:
        raise ValueError("a scan needs templates and a threshold above 0 and at most 1")
    min_overlap_ratio = ratio / (2 - ratio)
    template_bigrams = _template_bigrams(docs.sparkSession, templates)
    bigram_lists = [row.template for row in template_bigrams.collect()]
    prefilter_words = _select_prefilter_words(bigram_lists, min_overlap_ratio)
    vocabulary = set().union(*bigram_lists)
    has_prefilter_word = F.exists(
        F.expr(_words("text")), lambda word: word.isin(sorted(prefilter_words))
    )
    in_vocab_bigrams = F.array_distinct(
        F.filter(
            F.flatten("sentences.bigrams"),
            lambda bigram: bigram.isin(sorted(vocabulary)),
        )
    )

    documents = wrap_with_doc_key(docs)
    segmented = documents.filter(has_prefilter_word).selectExpr(
        "doc", f"explode(array({_split_sentences()})) AS sentences"
    )
    candidates = segmented.withColumn(
        "familiar", F.explode(F.array(in_vocab_bigrams))
    ).join(
        F.broadcast(_with_size_bounds(template_bigrams, min_overlap_ratio)),
        F.expr("size(array_intersect(template, familiar)) >= smallest"),
    )
    scored = candidates.selectExpr("doc", "license", f"inline({_best_passage()})")
    matches = _best_matches(
        scored.filter(
            f"2L * shared * {ratio.denominator} >= {ratio.numerator}L * sizes"
        )
    )
    return documents.join(matches, "doc", "left").selectExpr(
        "doc.doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "coalesce(matches, array()) AS matches",
    )


def _words(text: str) -> str:
    return rf"regexp_extract_all(replace(lower({text}), 'licenc', 'licens'), r'[\p{{L}}\p{{N}}]+', 0)"


def _bigrams(words: str) -> str:
    bigrams = f"transform({index_range('size(words) - 1')}, i -> concat(words[i], ' ', words[i + 1]))"
    return let(f"array_distinct({bigrams})", words=words)


def _template_bigrams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    values_sql = ", ".join(
        f"({quoted(name)}, {quoted(text)})" for name, text in templates
    )
    template_rows = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS templates(license, text)"
    )
    return template_rows.selectExpr(
        "license", f"{_bigrams(_words(_TEXT_WITHOUT_COPYRIGHT))} AS template"
    ).filter("size(template) > 0")


def _with_size_bounds(
    template_bigrams: DataFrame, min_overlap_ratio: Fraction
) -> DataFrame:
    """Add each template's bounds for a match: minimum overlap (``smallest``) and maximum bigram count (``largest``)."""
    numerator = min_overlap_ratio.numerator
    denominator = min_overlap_ratio.denominator
    min_overlap = (
        f"int((size(template) * {numerator}L + {denominator - 1}) DIV {denominator})"
    )
    max_size = f"int(size(template) * {denominator}L DIV {numerator})"
    return with_sql_columns(template_bigrams, smallest=min_overlap, largest=max_size)


def _select_prefilter_words(
    templates: list[list[str]], min_overlap_ratio: Fraction
) -> set[str]:
    """Return a set of words such that every match contains at least one of them.

    If a match can miss at most k of its template's bigrams, it must contain one of any k + 1. The bigrams with the
    longest words are chosen, because long words are rare.
    """
    prefilter_words = set()
    for bigrams in templates:
        longest_words = sorted(
            (max(bigram.split(), key=len) for bigram in bigrams), key=len, reverse=True
        )
        prefilter_words.update(
            longest_words[
                : len(bigrams) - math.ceil(min_overlap_ratio * len(bigrams)) + 1
            ]
        )
    return prefilter_words


def _split_sentences() -> str:
    """Return SQL that splits ``text`` into segments containing words, each with its ``line`` and distinct ``bigrams``.

    The first ``own`` bigrams lie within the segment; one more may span the boundary with the previous segment.
    ``top`` is the first of the copyright lines directly above the segment, or its own line if there are none.
    """
    segment = f"struct(i AS line, {_words(_TEXT_WITHOUT_COPYRIGHT)} AS words)"
    segments = rf"flatten(transform(lines, (line, i) -> transform(split(line, r'(?<=[.!?])\s+'), text -> {segment})))"
    boundary_lines = r"filter(sequence(above, piece.line), i -> i = above OR get(lines, i) NOT RLIKE r'[\p{L}\p{N}]')"
    boundary_bigram = (
        "array(concat(element_at(pieces[n - 1].words, -1), ' ', piece.words[0]))"
    )
    sentence = let(
        f"""struct(piece.line AS line, least(piece.line, array_max({boundary_lines}) + 1) AS top, size(inside) AS own,
                   IF(n = 0, inside, array_union(inside, {boundary_bigram})) AS bigrams)""",
        above="IF(n = 0, -1, pieces[n - 1].line)",
        inside=_bigrams("piece.words"),
    )
    return let(
        f"transform(pieces, (piece, n) -> {sentence})",
        lines=r"split(text, '\n')",
        pieces=f"filter({segments}, piece -> size(piece.words) > 0)",
    )


def _best_passage() -> str:
    """Return SQL for the run of ``sentences`` that best matches ``template``.

    The result is a single-element array, or an empty one if no run has enough overlap.

    A single pass maintains ``recent``, a sliding window of distinct bigrams, newest first, each with the sentence
    where its latest occurrence starts. Every run ending at the current sentence is a prefix of that window, so the
    window only needs to be longer than ``largest``, and the cost is linear in the text length even for repetitive text.

    Sentences too far from any template bigram are skipped: starting or ending a run with them never improves its score.
    """
    entry = """struct(bigram AS bigram, IF(i < sentences[n].own, n, n - 1) AS first,
                      touched[n] AND array_contains(template, bigram) AS known)"""
    retained_entries = "filter(state.recent, seen -> NOT array_contains(sentences[n].bigrams, seen.bigram))"
    new_entries = f"transform(slice(sentences[n].bigrams, 1, largest + 1), (bigram, i) -> {entry})"
    next_state = let(
        f"struct(recent AS recent, IF(touched[n], least(state.best, {_best_recent_run()}), state.best) AS best)",
        recent=f"slice(concat({new_entries}, {retained_entries}), 1, largest + 1)",
    )
    is_near_overlap = (
        "touched[n] OR get(touched, n + 1) OR exists(state.recent, seen -> seen.known)"
    )
    best_run = f"""aggregate({index_range("size(sentences)")}, CAST(struct(array(), NULL) AS {_SCAN_STATE_TYPE}),
                          (state, n) -> IF({is_near_overlap}, {next_state}, state), state -> state.best)"""
    return let(
        f"transform(filter(array({best_run}), run -> run IS NOT NULL), run -> {_locate_run()})",
        touched="transform(sentences, sentence -> arrays_overlap(sentence.bigrams, template))",
    )


def _best_recent_run() -> str:
    """Return SQL for the best run ending at sentence ``n``, or null if none can reach the minimum overlap."""
    sentence_boundaries = f"filter({index_range('size(recent)')}, i -> recent[i].first IS DISTINCT FROM get(recent, i + 1).first)"
    scored_run = let(
        """struct(-2 * shared / sizes AS misfit, -shared AS brevity,
                  sentences[n].line - sentences[recent[oldest].first].line AS height,
                  recent[oldest].first AS first, n AS last, sizes AS sizes)""",
        shared="size(filter(hits, hit -> hit <= oldest))",
        sizes="oldest + 1 + size(template)",
    )
    return let(
        f"IF(size(hits) >= smallest, array_min(transform({sentence_boundaries}, oldest -> {scored_run})), NULL)",
        hits=f"filter({index_range('size(recent)')}, i -> recent[i].known)",
    )


def _locate_run() -> str:
    """Return SQL for the bigram counts of ``run`` and the line and sentence where it ``begins`` and ``ends``.

    A licence's first or last words may only repeat bigrams already in the run. They do not affect the coefficient,
    but they are part of the match, so the span is extended to include them.
    """

    def extend_boundary(boundary: str, limit: str, added_bigrams: str) -> str:
        can_extend = f"abs(k - edge) = 1 AND forall({added_bigrams}, bigram -> array_contains(template, bigram))"
        return f"aggregate(sequence({boundary}, {limit}), {boundary}, (edge, k) -> IF({can_extend}, k, edge))"

    boundary_bigram = "slice(sentences[edge].bigrams, sentences[edge].own + 1, 1)"
    first_line = "IF(sentences[head].line < sentences[tail].line, sentences[head].top, sentences[head].line)"
    return let(
        f"""struct(-run.brevity AS shared, run.sizes AS sizes, struct({first_line} AS line, head AS sentence) AS begins,
                   struct(sentences[tail].line AS line, tail AS sentence) AS ends)""",
        head=extend_boundary(
            "run.first",
            "0",
            f"concat(slice(sentences[k].bigrams, 1, sentences[k].own), {boundary_bigram})",
        ),
        tail=extend_boundary("run.last", "size(sentences) - 1", "sentences[k].bigrams"),
    )


def _best_matches(scored: DataFrame) -> DataFrame:
    """Aggregate the ``matches`` for each document, collecting at most one per licence."""
    ranked_match = "struct(struct(-2 * shared / sizes AS misfit, -shared AS brevity, license) AS rank, begins, ends)"
    best_match = f"min(struct({ranked_match}.rank, ends.line - begins.line, {ranked_match} AS match)).match"
    per_license = scored.groupBy("doc", "license").agg(
        *aliased_columns(best=best_match)
    )
    per_document = per_license.groupBy("doc").agg(
        *aliased_columns(bests="sort_array(collect_list(best))")
    )
    overlaps_better_match = "exists(bests, other -> other.rank < m.rank AND other.begins <= m.ends AND m.begins <= other.ends)"
    match = "struct(m.rank.license, -m.rank.misfit AS dice, m.begins.line AS first_line, m.ends.line AS last_line)"
    return per_document.selectExpr(
        "doc",
        f"transform(filter(bests, m -> NOT {overlaps_better_match}), m -> {match}) AS matches",
    )

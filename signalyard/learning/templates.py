"""Mine message templates from uncategorised log bodies."""

from pyspark.sql import DataFrame

from signalyard.functions.body_patterns import (
    DEFAULT_CATEGORY,
    body_category,
    with_searchable_body,
)
from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.operators.log_sketches import BODY_TEMPLATE
from signalyard.storage.scratch import materialize_with_metrics

WILDCARD = "<*>"


def discover_templates(
    logs: DataFrame, min_variants: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Return one row per template of uncategorised bodies, proposing those covering at least ``min_share`` as categories.

    Numbers and ids are masked first. Then, wherever at least ``min_variants`` messages differ in only one word, that
    word becomes a wildcard; this repeats until no more templates merge. Messages are grouped by a hash of their other
    words, which avoids pairwise comparison and keeps the cost linear in body length. ``pattern`` is a regular
    expression that matches all bodies of the template.
    """
    uncategorised_df = with_searchable_body(logs).filter(
        f"{body_category()} = '{DEFAULT_CATEGORY}'"
    )
    messages = uncategorised_df.select(
        *aliased_columns(
            template=rf"trim(regexp_replace(replace({BODY_TEMPLATE}, '#.#', '#'), r'\s+', ' '))",
            row_count="1L",
            first_seen="event_time",
            last_seen="event_time",
            example_body="body",
        )
    )
    previous_count = None
    while True:
        templates, totals = materialize_with_metrics(
            _merge_duplicate_templates(messages),
            templates="count(*)",
            rows="sum(row_count)",
        )
        if totals["templates"] == previous_count:
            return _summarise_templates(templates, totals["rows"] or 1, min_share)
        messages = _generalise_templates(templates, min_variants)
        previous_count = totals["templates"]


def _merge_duplicate_templates(messages: DataFrame) -> DataFrame:
    return messages.groupBy("template").agg(
        *aliased_columns(
            row_count="sum(row_count)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
            example_body="min(example_body)",
        )
    )


def _generalise_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Replace the word that varies between otherwise identical templates with a wildcard.

    A position needs at least ``min_variants`` variants or an existing wildcard. The first word is never replaced.
    """
    tokenised_df = with_sql_columns(
        templates, template_id="md5(template)", words="split(template, ' ')"
    )
    word_hashes = with_sql_columns(
        tokenised_df,
        hashes="transform(words, (word, position) -> xxhash64(word, position))",
    )
    template_hashes = with_sql_columns(
        word_hashes,
        whole="aggregate(hashes, 0L, (combined, word_hash) -> combined ^ word_hash)",
    )
    word_positions = (
        template_hashes.selectExpr(
            "template_id", "whole", "posexplode(hashes) AS (position, word_hash)"
        )
        .filter("position > 0")
        .selectExpr(
            "template_id", "position", "word_hash", "whole ^ word_hash AS other_words"
        )
    )
    wildcard_condition = f"count(*) >= {min_variants} OR bool_or(word_hash = xxhash64('{WILDCARD}', position))"
    variant_groups = (
        word_positions.groupBy("position", "other_words")
        .agg(*aliased_columns(varies=wildcard_condition))
        .filter("varies")
    )
    wildcard_positions = (
        word_positions.join(variant_groups, ["position", "other_words"], "left_semi")
        .groupBy("template_id")
        .agg(*aliased_columns(positions="collect_list(position)"))
    )
    masked_words_sql = f"transform(words, (word, position) -> IF(array_contains(positions, position), '{WILDCARD}', word))"
    return with_sql_columns(
        tokenised_df.join(wildcard_positions, "template_id", "left"),
        template=f"array_join({masked_words_sql}, ' ')",
    )


def _summarise_templates(
    templates: DataFrame, total_rows: int, min_share: float
) -> DataFrame:
    escaped_word_sql = r"regexp_replace(word, r'[\\^$.|?*+()\[\]{}]', r'\\$0')"
    word_pattern_sql = rf"IF(word = '{WILDCARD}', r'\S+', replace({escaped_word_sql}, '#', '[A-Za-z0-9.#]+'))"
    category_sql = r"array_join(slice(regexp_extract_all(lower(template), r'\p{L}+', 0), 1, 3), '_')"
    return templates.select(
        "template",
        "row_count",
        *aliased_columns(
            row_share=f"row_count / {total_rows}",
            proposed_category=f"IF(row_count / {total_rows} >= {min_share}D, nullif({category_sql}, ''), NULL)",
            pattern=rf"array_join(transform(split(template, ' '), word -> {word_pattern_sql}), r'\s+')",
        ),
        "example_body",
        "first_seen",
        "last_seen",
    )

"""Detect license texts and notices by fuzzy matching against templates.

Texts are normalised to words and compared using the Dice coefficient of their word bigram sets:
twice the intersection size divided by the sum of the set sizes. A notice is only a small part of a
document, so the candidates are the full text, every clause, sentence, line and paragraph, and every
sliding window with the same number of paragraphs as a template.

Two filters prune most comparisons without missing a match. Size filter: to reach a coefficient t,
a passage must have between t / (2 - t) and (2 - t) / t times the template's bigram count. Prefix
filter: it must contain one of the template's longest bigrams (anchors), which rarely occur by chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm.columns import (
    evaluate_once,
    drop_first,
    text_or_empty,
    drop_last,
    with_struct_fields,
    extract_words,
)
from cartloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from cartloom.sources.literals import literal_array, create_literal_df

# Also split after the subject of "... is licensed", since the subject varies between notices.
_CLAUSE_END_PATTERN = r"[.!?;]\s+|\s[-–—]+\s|\s\(|,\ssee\s|\s(?:is|are)\s(?=\w+ed\s)|\n"
# A line containing only comment markers counts as blank.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_SPLIT_PATTERNS = (_CLAUSE_END_PATTERN, r"(?<=[.!?])\s+", r"\n", _PARAGRAPH_END_PATTERN)
# Matches alphanumeric sequences, skipping the trailing 0 of a version such as 2.0.
_WORD_PATTERN = r"(?!(?<=\d\.)0\b)[\p{L}\p{N}]+"
_TEMPLATE_SCHEMA = (
    "struct<license: string, family: string, bigrams: array<string>, paragraphs: int>"
)
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``license_matches`` and the best match's ``license``, ``license_family`` and ``dice``.

    A passage matches its most similar template if the Dice coefficient is at least ``threshold``.
    The array lists each matched license once, by descending similarity, with the zero-based
    ``start`` and ``length`` of its best passage in code points. Ties are broken by smaller license
    id, longer template, then shorter passage. Many open-source licenses begin with "All rights
    reserved", so it is the best match only when nothing else matches. If there is no match, as with
    null or empty text, the array is empty and the other three columns are null.

    Texts are scanned in full, and the templates are literals in the query plan, so there is no
    shuffle. Returns one row per input row, including duplicates, so empty input gives empty output.
    Existing columns with the output names are replaced; all others pass through, including nulls.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    template_records = _prepare_templates(docs.sparkSession, templates)
    templates_col = literal_array(template_records, _TEMPLATE_SCHEMA)
    anchors = {
        bigram
        for record in template_records
        for bigram in _select_anchor_bigrams(record["bigrams"], threshold)
    }
    anchors_col = literal_array(sorted(anchors), "string")
    window_sizes = sorted({record["paragraphs"] for record in template_records} - {1})
    text = text_or_empty()

    def has_anchor(passage: Column) -> Column:
        return F.arrays_overlap(_extract_bigrams(passage), anchors_col)

    def match_passage(passage: Column) -> Column:
        distinct_bigrams = F.array_distinct(_extract_bigrams(passage))
        return evaluate_once(
            distinct_bigrams,
            lambda bigrams: _find_best_match(
                passage, bigrams, templates_col, threshold
            ),
        )

    passages = F.array_distinct(
        F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in _SPLIT_PATTERNS)
        )
    )
    anchored_passages = F.array_union(
        F.filter(passages, has_anchor),
        _find_candidate_passages(text, window_sizes, has_anchor),
    )
    candidates = F.when(has_anchor(text), anchored_passages).otherwise(F.array())
    matches = F.filter(
        F.transform(candidates, match_passage), lambda match: match.isNotNull()
    )
    unique_matches = evaluate_once(
        F.sort_array(matches),
        lambda sorted_matches: _deduplicate_by_license(sorted_matches, text),
    )
    return with_struct_fields(docs, evaluate_once(unique_matches, _summarize_matches))


def _extract_bigrams(text: Column) -> Column:
    def join_adjacent(words: Column) -> Column:
        return F.zip_with(
            drop_last(words, 1),
            drop_first(words, 1),
            lambda a, b: F.concat_ws(" ", a, b),
        )

    return evaluate_once(
        extract_words(
            F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), _WORD_PATTERN
        ),
        join_adjacent,
    )


def _find_candidate_passages(
    text: Column, window_sizes: Sequence[int], has_anchor: Callable[[Column], Column]
) -> Column:
    """Return the original text of each paragraph window of the given sizes that contains an anchor.

    A bigram spans at most two adjacent paragraphs, so only adjacent pairs are searched.
    """

    def find_windows(segments: Column) -> Column:
        def get_window_starts(size: Column) -> Column:
            last_start = F.size(segments) / 2 - size
            return F.filter(
                F.sequence(F.lit(0), last_start.cast("int")),
                lambda start: last_start >= 0,
            )

        def get_window_text(start: Column, size: Column) -> Column:
            return F.concat_ws("", _slice_array(segments, 2 * start, 2 * size - 1))

        def select_anchored_windows(pair_has_anchor: Column) -> Column:
            def select_windows_of_size(size: Column) -> Column:
                anchored_starts = F.filter(
                    get_window_starts(size),
                    lambda start: F.array_max(
                        _slice_array(pair_has_anchor, start, size - 1)
                    ),
                )
                return F.transform(
                    anchored_starts, lambda start: get_window_text(start, size)
                )

            return F.flatten(
                F.transform(literal_array(window_sizes, "int"), select_windows_of_size)
            )

        pair_size = F.lit(2)
        return evaluate_once(
            F.transform(
                get_window_starts(pair_size),
                lambda start: has_anchor(get_window_text(start, pair_size)),
            ),
            select_anchored_windows,
        )

    paragraphs = F.split(text, _PARAGRAPH_END_PATTERN)
    separators = extract_words(text, _PARAGRAPH_END_PATTERN)
    return evaluate_once(
        F.flatten(F.zip_with(paragraphs, separators, lambda a, b: F.array(a, b))),
        find_windows,
    )


def _slice_array(array_col: Column, start: Column, length: Column) -> Column:
    """Return ``length`` (>= 1) elements from ``start``. ``slice`` would copy the whole array per call."""
    return F.transform(
        F.sequence(start, start + length - 1), lambda i: F.get(array_col, i)
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Compute template bigrams and paragraph counts with the same expressions used for documents."""
    templates_df = create_literal_df(
        spark, "license string, family string, text string", templates
    )
    bigrams = F.array_distinct(_extract_bigrams(text_or_empty())).alias("bigrams")
    paragraphs = F.filter(
        F.split(text_or_empty(), _PARAGRAPH_END_PATTERN),
        lambda part: part.rlike(_WORD_PATTERN),
    )
    paragraph_count = F.size(paragraphs).alias("paragraphs")
    rows = templates_df.select("license", "family", bigrams, paragraph_count).collect()
    if not all(row.bigrams for row in rows):
        raise ValueError("a template needs at least two words")
    return [row.asDict() for row in rows]


def _select_anchor_bigrams(bigrams: Sequence[str], threshold: float) -> list[str]:
    """Select enough of a template's longest bigrams that any matching passage must contain one."""
    min_overlap = max(
        math.ceil(len(bigrams) * threshold / (2 - threshold) - _EPSILON), 1
    )
    return sorted(bigrams, key=len, reverse=True)[: len(bigrams) - min_overlap + 1]


def _find_best_match(
    passage: Column, passage_bigrams: Column, templates_col: Column, threshold: float
) -> Column:
    """Return the passage's best match, or null, as a struct that sorts better matches first."""

    def compute_dice(template: Column, overlap: Column) -> Column:
        return 2 * overlap / (F.size(passage_bigrams) + F.size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        return (
            compute_dice(
                template, F.least(F.size(passage_bigrams), F.size(template["bigrams"]))
            )
            >= threshold
        )

    def score_template(template: Column) -> Column:
        return F.struct(
            (
                -compute_dice(
                    template,
                    F.size(F.array_intersect(passage_bigrams, template["bigrams"])),
                )
            ).alias("order"),
            template["license"].alias("license"),
            template["family"].alias("family"),
            (-F.size(template["bigrams"])).alias("brevity"),
            F.length(passage).alias("length"),
            passage.alias("passage"),
        )

    candidates = F.transform(
        F.filter(templates_col, passes_size_filter), score_template
    )
    return F.array_min(F.filter(candidates, lambda match: -match["order"] >= threshold))


def _deduplicate_by_license(sorted_matches: Column, text: Column) -> Column:
    def format_match(match: Column) -> Column:
        return F.struct(
            match["license"].alias("license"),
            match["family"].alias("family"),
            (-match["order"]).alias("dice"),
            (F.position(match["passage"], text) - 1).alias("start"),
            match["length"].alias("length"),
        )

    def get_first_match(license_id: Column) -> Column:
        return F.element_at(
            sorted_matches,
            F.array_position(sorted_matches["license"], license_id).cast("int"),
        )

    return F.transform(
        F.transform(F.array_distinct(sorted_matches["license"]), get_first_match),
        format_match,
    )


def _summarize_matches(matches: Column) -> Column:
    license_grants = F.filter(
        matches, lambda match: match["license"] != ALL_RIGHTS_RESERVED
    )
    best_match = F.get(F.concat(license_grants, matches), 0)
    return F.struct(
        best_match["license"].alias("license"),
        best_match["family"].alias("license_family"),
        best_match["dice"].alias("dice"),
        matches.alias("license_matches"),
    )

import random
import re

import pytest

from cartloom.llm import queries
from cartloom.llm.license_templates import TEMPLATES, LicenseTemplate
from cartloom.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    uses_python_worker,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
MULTI_PARAGRAPH_TEMPLATES = [
    template for template in TEMPLATES if "\n\n" in template.text
]


def bigrams(text):
    normalized = re.sub(r"(?<=\d)\.0\b", "", text.lower().replace("licenc", "licens"))
    words = re.findall(r"[^\W_]+", normalized)
    return set(zip(words, words[1:]))


def brute_force_matches(text, threshold):
    """Return the best Dice score per license by comparing every passage with every template."""
    templates = [(template.license, bigrams(template.text)) for template in TEMPLATES]
    passages = [
        text,
        *text.split("\n"),
        *re.split(r"(?<=[.!?])\s+", text),
        *text.split("\n\n"),
    ]
    passages += re.split(
        r"[.!?;]\s+|\s-+\s|\s\(|,\ssee\s|\s(?:is|are)\s(?=\w+ed\s)|\n", text
    )
    paragraphs = text.split("\n\n")
    for window_size in {template.text.count("\n\n") + 1 for template in TEMPLATES}:
        starts = range(len(paragraphs) - window_size + 1)
        passages += [
            " ".join(paragraphs[start : start + window_size]) for start in starts
        ]
    best_scores = {}
    for ngrams in map(bigrams, passages):
        neg_dice, name = min(
            (-2 * len(ngrams & t) / (len(ngrams) + len(t)), name)
            for name, t in templates
        )
        if -neg_dice >= threshold:
            best_scores[name] = max(-neg_dice, best_scores.get(name, 0))
    return best_scores


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    # Deliberately corrupt the templates by dropping and adding words.
    def make_noisy_text():
        words = [
            word for word in rng.choice(TEMPLATES).text.split() if rng.random() > 0.08
        ]
        return " ".join([*words, generate_prose(rng.random(), rng.randint(0, 3))])

    def embed_noisy_template(template):
        words = [word for word in template.text.split(" ") if rng.random() > 0.04]
        return "\n\n".join(
            [
                generate_prose(1, 200),
                " ".join(words),
                make_noisy_text(),
                generate_prose(2, 200),
            ]
        )

    texts = [
        f"{generate_prose(n, 20)}\n{make_noisy_text()}\n\n{make_noisy_text()}"
        for n in range(150)
    ]
    texts += map(embed_noisy_template, MULTI_PARAGRAPH_TEMPLATES * 3)
    rows = collect_by_id(
        scan_licenses(make_documents(spark, texts), threshold=threshold)
    )
    actual = [
        {match.license: match.dice for match in rows[n].license_matches}
        for n in sorted(rows)
    ]
    assert actual == [brute_force_matches(text, threshold) for text in texts] and any(
        actual
    )


def test_detects_every_template_in_comment_block(spark):
    def format_as_comment(text):
        lines = text.upper().replace("LICENS", "LICENC").split("\n")
        return "".join(f" * {line}\n" for line in lines)

    rows = collect_by_id(
        scan_licenses(
            make_documents(spark, [format_as_comment(t.text) for t in TEMPLATES])
        )
    )
    assert [rows[n][2:5] for n in range(len(TEMPLATES))] == [
        (*t[:2], 1.0) for t in TEMPLATES
    ]


def test_locates_notice_at_end_of_long_text_without_false_positives(spark):
    long_text = f"🙂 {generate_prose(1, 100_000)}. Released under the MIT License."
    negatives = [
        "She lost her driving licence.",
        "This work is licensed under the Foo License.",
    ]
    rows = collect_by_id(
        scan_licenses(make_documents(spark, [long_text, *negatives, *EDGE_CASE_TEXTS]))
    )
    (match,) = rows.pop(0).license_matches
    assert (
        long_text[match.start : match.start + match.length]
        == "Released under the MIT License."
    )
    assert all(row[2:] == (None, None, None, []) for row in rows.values())


def test_locates_multi_paragraph_license_at_any_position(spark):
    filler = "\n\n".join(generate_prose(n, 40) for n in range(30))
    cases = [
        (template.license, template.text.replace("\n\n", "\n#\n\n"), layout)
        for template in MULTI_PARAGRAPH_TEMPLATES
        for layout in ("{0}\n\n{1}", "{1}\n\n{0}\n\n{1}", "{1}\n\n{0}")
    ]
    texts = [layout.format(license_text, filler) for _, license_text, layout in cases]
    rows = collect_by_id(scan_licenses(make_documents(spark, texts)))
    for n, (name, license_text, _) in enumerate(cases):
        best_match = rows[n].license_matches[0]
        assert (best_match.license, best_match.dice) == (name, 1.0)
        assert (
            texts[n][best_match.start : best_match.start + best_match.length]
            == license_text
        )


def test_detects_license_after_many_paragraphs(spark):
    prefix = "word\n\n" * 100_000
    template = MULTI_PARAGRAPH_TEMPLATES[0]
    (match,) = (
        scan_licenses(make_documents(spark, [prefix + template.text]))
        .first()
        .license_matches
    )
    assert match == (*template[:2], 1.0, len(prefix), len(template.text))


def test_detects_notice_within_sentence_unless_negated(spark):
    expected = {
        "This project is licensed under the MIT License - see the LICENSE file for more.": "MIT",
        "All maps on this site are released under CC BY-SA 4.0 (ask us first).": "CC-BY-SA-4.0",
        "This small project is not licensed under the MIT License, sad to say.": None,
    }
    rows = collect_by_id(scan_licenses(make_documents(spark, list(expected))))
    assert {row.text: row.license for row in rows.values()} == expected


def test_license_grant_takes_precedence_over_all_rights_reserved(spark):
    text = "Copyright 2020 Somebody. All rights reserved.\n\nNow released under the MIT License."
    row = scan_licenses(make_documents(spark, [text])).first()
    assert [match.license for match in row.license_matches] == [
        "All-Rights-Reserved",
        "MIT",
    ]
    assert (row.license, row.license_family, row.dice) == ("MIT", "permissive", 8 / 9)


def test_custom_templates_break_ties_by_name_and_require_two_words(spark):
    templates = [
        LicenseTemplate(name, "restricted", "For house use only") for name in ("B", "A")
    ]
    result = scan_licenses(make_documents(spark, ["for house use, only"]), templates)
    assert result.first().license == "A"
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("C", "restricted", "Mine")]
        )


def test_license_scan_query_matches_corpus_notices(spark, corpus_folder, corpus_texts):
    result = queries.license_scan(spark, corpus_folder)
    assert "Exchange" not in get_executed_plan(result) and not uses_python_worker(
        result
    )
    rows = collect_by_id(result)
    for doc_id, text in corpus_texts.items():
        expected = {name for notice, name in NOTICES.items() if notice in text}
        assert {match.license for match in rows[doc_id].license_matches} == expected

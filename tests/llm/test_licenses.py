"""Tests for license matching against a reference Dice coefficient. Copyright holders and projects are fictional."""

import random
from itertools import combinations

import pytest

from lakeloom.llm import queries
from lakeloom.llm.license_templates import LICENSE_TEXTS, standard_templates
from lakeloom.llm.licenses import read_templates, scan_licenses, word_bigrams
from tests.llm.corpora import documents, prose
from tests.support import physical_plan, collect_sorted_rows


def dice(left_text: str, right_text: str) -> float:
    left = word_bigrams(left_text)
    right = word_bigrams(right_text)
    return 2 * len(left & right) / (len(left) + len(right))


def detect_license_names(spark, texts: list[str]) -> list[list[str]]:
    scanned_rows = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "matches"
    )
    return [
        sorted(match["license"] for match in matches) for _, matches in scanned_rows
    ]


def test_detects_every_embedded_template_without_false_positives(spark):
    names, templates = zip(*standard_templates())
    texts = [
        f"{prose(i, 20)} {template.upper()} {prose(-i, 20)}"
        for i, template in enumerate(templates)
    ]
    assert detect_license_names(
        spark, [text.replace("\n", "\r\n * ") for text in texts]
    ) == [[name] for name in names]


def test_edited_text_matches_reference_dice_and_pruning_keeps_best_template(spark):
    originals = [text for text in LICENSE_TEXTS.values() if len(text) > 400]
    texts = [
        text.replace(" is ", " was ").replace(" OR ", " OR ELSE ", 2)
        for text in originals
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    for text, (_, (match,)) in zip(
        texts, collect_sorted_rows(scanned_df, "doc_id", "matches"), strict=True
    ):
        passage = text[match["start"] : match["end"]]
        best_match = max(
            (dice(passage, template), name) for name, template in standard_templates()
        )
        assert (match["dice"], match["license"]) == best_match
        assert 0.8 < dice(text, LICENSE_TEXTS[match["license"]]) <= match["dice"] < 1
    assert "NestedLoop" not in physical_plan(scanned_df)


def test_score_with_inserted_clause_matches_reference_dice(spark):
    # The clauses are synthetic. The last is long, but has few distinct bigrams.
    clauses = [
        [f"clause{i}" for i in range(length)] for length in (10, 20, 40, 70, 120)
    ] + [["blank"] * 2000]
    texts, expected = [], []
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
        words = LICENSE_TEXTS[name].split()
        for clause in clauses:
            texts.append(
                " ".join(
                    [*words[: len(words) // 2], *clause, *words[len(words) // 2 :]]
                )
            )
            score = dice(texts[-1], LICENSE_TEXTS[name])
            expected.append(
                (len(expected), name, score)
                if score >= 0.8
                else (len(expected), None, None)
            )
    assert (
        collect_sorted_rows(
            scan_licenses(documents(spark, enumerate(texts))),
            "doc_id",
            "license",
            "dice",
        )
        == expected
    )
    assert sum(name is None for _, name, _ in expected) == 3


def test_match_spans_max_allowed_gap_without_hiding_adjacent_matches(spark):
    texts = [
        "a b c d x y d e f g",
        "a b c d x y z d e f g",
        "a b c d e. " * 50 + "a b c d e f g",
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(texts)), [("own", "a b c d e f g")]
    )
    assert collect_sorted_rows(scanned_df.select("doc_id", "matches.dice")) == [
        (0, [0.8]),
        (1, []),
        (2, [1.0] + [0.8] * 50),
    ]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [(0.8, [(0, "own"), (1, None)]), (0.5, [(0, "own"), (1, "own")])],
)
def test_passage_at_minimum_length_matches(spark, threshold, expected):
    docs_df = documents(spark, enumerate(["a b c d e", "a b c d"]))
    assert (
        collect_sorted_rows(
            scan_licenses(docs_df, [("own", "a b c d e f g")], threshold),
            "doc_id",
            "license",
        )
        == expected
    )


def test_distinguishes_adjacent_notices_and_ignores_incidental_license_terms(spark):
    texts = [
        f"Copyright 2020 Example Ltd. All rights reserved.\n{LICENSE_TEXTS['BSD-3-Clause']}\n{LICENSE_TEXTS['MIT']}",
        "Released under the MIT Licence. Photos licensed under CC BY-SA 3.0.",
        "The pub is licensed under the terms of the act, and all rights of the author are reserved.",
    ]
    assert detect_license_names(spark, texts) == [
        ["All-Rights-Reserved", "BSD-3-Clause", "MIT"],
        ["CC-BY-SA-3.0", "MIT"],
        [],
    ]


def test_notice_prefix_without_known_license_name_does_not_match(spark):
    texts = [
        "The house was sold under the terms of the will.",
        "Use it under the terms of the Example License.",
    ]
    assert detect_license_names(spark, texts) == [[], []]


def test_text_matches_when_any_word_span_meets_threshold(spark):
    rng = random.Random(0)
    template = "a b c d e f g h i j a b k"
    choices = [
        [word] * 12 + ["", "x", f"{word}.", "a b"] for word in template.split() * 2
    ]
    variants = [list(map(rng.choice, choices)) for _ in range(300)]
    texts = [" ".join(words) for words in variants]
    spans_by_doc = [
        [
            " ".join(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        ]
        for words in variants
    ]
    expected = [
        (doc_id, any(dice(span, template) >= 0.8 for span in spans))
        for doc_id, spans in enumerate(spans_by_doc)
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), [("own", template)])
    assert (
        collect_sorted_rows(
            scanned_df.selectExpr("doc_id", "license IS NOT NULL AS found")
        )
        == expected
    )
    assert 50 < sum(has_match for _, has_match in expected) < 250


def test_reads_and_distinguishes_long_templates_from_directory(spark, tmp_path):
    clauses = [f"{prose(i, 8)}." for i in range(700)]
    v1_text = "\n".join(clauses)
    v2_text = "\n".join([*clauses[:650], prose("amended", 400)])
    for name, text in {
        "Long-1.0.txt": v1_text,
        "Long-2.0.txt": v2_text,
        "README": "no template",
    }.items():
        (tmp_path / name).write_text(text)
    shortened_text = "\n".join(
        clause for i, clause in enumerate(clauses) if i % 20 != 5
    )
    docs_df = documents(
        spark,
        enumerate(
            [
                f"{v2_text}\n{v1_text}\n{v1_text}",
                shortened_text,
                v1_text[: len(v1_text) // 2],
            ]
        ),
    )
    scanned_df = scan_licenses(docs_df, read_templates(spark, str(tmp_path)))
    assert collect_sorted_rows(
        scanned_df.selectExpr(
            "doc_id", "sort_array(matches.license) AS names", "matches.dice"
        )
    ) == [
        (0, ["Long-1.0", "Long-1.0", "Long-2.0"], [1.0] * 3),
        (1, ["Long-1.0"], [dice(shortened_text, v1_text)]),
        (2, [], []),
    ]
    with pytest.raises(ValueError, match="word bigrams"):
        scan_licenses(docs_df, read_templates(spark, str(tmp_path / "nowhere")))


def test_repeated_notice_matches_once_per_occurrence(spark):
    assert detect_license_names(spark, ["All rights reserved. " * 20_000]) == [
        ["All-Rights-Reserved"] * 20_000
    ]


def test_handles_edge_case_rows(spark):
    notice = "😀 All rights reserved."
    long_text = prose("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (3, "other"),
        (None, notice),
        (4, f"{long_text} {notice}"),
    ]
    scanned_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "dice", "matches.start", "matches.end"
    )
    assert collect_sorted_rows(scanned_df) == [
        (1, None, [], []),
        (2, None, [], []),
        (3, 1.0, [2], [21]),
        (3, None, [], []),
        (4, 1.0, [len(long_text) + 3], [len(long_text) + 22]),
        (None, 1.0, [2], [21]),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_finds_exactly_the_documents_with_notices(
    spark, medium_extract, sample_texts
):
    matches_by_doc = dict(
        collect_sorted_rows(
            queries.license_scan(spark, medium_extract), "doc_id", "matches"
        )
    )
    keywords = {
        "MIT": "MIT License",
        "GPL-3.0": "GNU General",
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    assert matches_by_doc.keys() == sample_texts.keys()
    for name, keyword in keywords.items():
        expected = {doc_id for doc_id, text in sample_texts.items() if keyword in text}
        assert (
            expected
            and {
                doc_id
                for doc_id, matches in matches_by_doc.items()
                if f"{name}:" in matches
            }
            == expected
        )

"""Tests for the corpus pipeline, running each stage on the previous stage's output. The email address is fictional."""

import pytest

import corpus_pipeline
from lakeloom.llm.corpus import store
from tests.llm.corpora import documents, apply_random_edits, pack_token_ids, prose
from tests.support import collect_sorted_rows

CLEAN_DOCS = [(doc_id, prose(doc_id, 200)) for doc_id in range(60)]
INJECTED_DOCS = [
    (100, None),
    (101, "too short"),
    (102, prose("junk").replace(" ", "### ")),
    (103, CLEAN_DOCS[3][1]),
    (104, apply_random_edits(CLEAN_DOCS[4][1], 0, 2)),
    (105, prose("private") + " Write to ann@example.org."),
    (106, prose("long", 30_000), None, None),
    CLEAN_DOCS[5],
]


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tokenizer):
    docs_df = documents(spark, CLEAN_DOCS + INJECTED_DOCS)
    expected_dtypes = docs_df.dtypes
    expected_ids = sorted(row[0] for row in CLEAN_DOCS + INJECTED_DOCS)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, ([100, 101, 102], [3, 5], [104], []), strict=True
    ):
        docs_df = store(stage(spark, docs_df, "unused"))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes and collect_sorted_rows(
            docs_df, "doc_id"
        ) == [(doc_id,) for doc_id in expected_ids]

    texts = {row[0]: row[1] for row in CLEAN_DOCS + INJECTED_DOCS} | {
        105: prose("private") + " Write to [EMAIL]."
    }
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in expected_ids
    ]
    tokens_by_doc = dict.fromkeys(expected_ids, b"")
    for doc_id, _, token_ids in collect_sorted_rows(
        packing_stage(spark, docs_df, "unused"), "doc_id", "piece", "token_ids"
    ):
        tokens_by_doc[doc_id] += token_ids
    assert tokens_by_doc == {
        doc_id: pack_token_ids([*tokenizer.encode(texts[doc_id]).ids, 2])
        for doc_id in expected_ids
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("exact_dedup", [2, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("pii", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    rows = [
        (1, None, None, None),
        (2, ""),
        CLEAN_DOCS[3],
        CLEAN_DOCS[3],
        (4, prose("long", 80_000)),
        (None, prose("no id")),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), "unused"
    )
    assert collect_sorted_rows(
        result_df.filter("piece = 0") if name == "packing" else result_df, "doc_id"
    ) == list(zip(ids))


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], []), (CLEAN_DOCS[:1] + INJECTED_DOCS[:2], [(0, 0, 0, 0)])]
)
def test_pipeline_runs_end_to_end_from_directory(spark, tmp_path, rows, pieces):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)),
            "doc_id",
            "piece",
            "sequence_id",
            "offset",
        )
        == pieces
    )

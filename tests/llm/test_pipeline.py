"""End-to-end pipeline test on the sample corpus, with each stage reading the previous stage's output."""

import re

import corpus_pipeline
from cohortlens.llm import definitions
from tests.llm.support import by_id, run_corpus_sql
from tests.support import read_records


def test_each_stage_output_propagates_downstream(
    spark, sample_dir, sample_documents, monkeypatch
):
    original_materialize = corpus_pipeline.materialize
    stage_outputs = {}

    def materialize_spy(docs_df, name, **options):
        stage_outputs[name] = original_materialize(docs_df, name, **options)
        return stage_outputs[name]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    sequences = by_id(corpus_pipeline.run(spark, str(sample_dir)))
    assert list(stage_outputs) == [
        "language_id",
        "near_dedup",
        "decontamination",
        "pii",
    ]
    language_identified, deduplicated, decontaminated, deidentified = map(
        by_id, stage_outputs.values()
    )

    assert language_identified == sample_documents
    _, components = run_corpus_sql(
        definitions.NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir
    )
    canonical_ids = {component_id for _, _, component_id, _ in components}
    assert (
        deduplicated
        == [row for row in language_identified if row["doc_id"] in canonical_ids]
        != language_identified
    )
    benchmark_texts = [
        item["text"].casefold() for item in read_records(sample_dir, "benchmark")
    ]
    assert (
        decontaminated
        == [
            row
            for row in deduplicated
            if not any(item in row["text"].casefold() for item in benchmark_texts)
        ]
        != deduplicated
    )
    assert [(row["doc_id"], len(row["text"])) for row in deidentified] == [
        (row["doc_id"], row["n_chars"]) for row in decontaminated
    ]
    emails = [
        {email for row in rows for email in re.findall(r"\S+@\S+", row["text"])}
        for rows in (decontaminated, deidentified)
    ]
    assert emails[0] and emails[0].isdisjoint(emails[1])
    credential_pattern = re.compile(
        r"""(?i)(token|api_?key|password) *[:=] *["']?\w{12}|AKIA[A-Z0-9]{14}"""
    )
    assert [
        any(credential_pattern.search(row["text"]) for row in rows)
        for rows in (decontaminated, deidentified)
    ] == [True, False]
    assert sorted({row["doc_id"] for row in sequences}) == [
        row["doc_id"] for row in deidentified
    ]

"""Test that the pipeline's decontamination stage is fitted on all of its input documents."""

import random

import corpus_pipeline
from cohortlens.llm import decontamination
from tests.llm.support import make_corpus_df, generate_random_words
from tests.support import rows


def test_stage_fits_latent_space_on_all_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    original_svd = decontamination.randomized_svd
    passage_counts = []
    item = " ".join(generate_random_words(rng, 15))
    make_corpus_df(spark, [item], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = make_corpus_df(
        spark,
        [item, None, *(" ".join(generate_random_words(rng, 10)) for _ in range(1500))],
    )

    def svd_spy(df, *args, **kwargs):
        unpack = kwargs.get("entries", lambda batch: [batch])
        passage_counts.extend(
            len(chunk) for batch in df.toArrow().to_batches() for chunk in unpack(batch)
        )
        return original_svd(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(
        spark, docs_df, str(tmp_path)
    )
    assert rows(decontaminated_df, "doc_id") == [(doc_id,) for doc_id in range(1, 1502)]
    assert sum(passage_counts) == 1502

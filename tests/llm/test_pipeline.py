"""Test that each corpus pipeline stage removes exactly the expected documents."""

import corpus_pipeline
from cartload.llm.corpus import read_input
from cartload.sources.scratch import materialize
from tests.llm.corpora import generate_text, write_corpus


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    rows = [
        (n, generate_text(n, 3_000 if n == 2 else 200, lang), lang)
        for n, lang in enumerate(["en", "de", "es"] * 3)
    ]
    rows += [(10, None, None), (11, "", "en"), (12, "404 ...", "en")]
    rows += [
        rows[0],
        (13, rows[1][1].replace(" ", "\t"), "de"),
        (None, rows[1][1], None),
    ]
    rows += [
        (14, rows[3][1].replace("a", "A"), "en"),
        (15, f"{generate_text(15, 80)} {benchmark_text} {generate_text(16, 80)}", "en"),
    ]
    corpus_dir = write_corpus(tmp_path, rows, [(1, benchmark_text)])
    docs_df = read_input(spark, corpus_dir, "documents")
    remaining_ids = [row[0] for row in rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [0, 13, None], [14], [15]]
    ):
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
        docs_df = filtered_df
    layout = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in layout if row.piece == 0) == list(range(9))
    assert max(row.piece for row in layout) > 0


def test_pipeline_runs_end_to_end(spark, any_corpus):
    layout_df = corpus_pipeline.run(spark, any_corpus)
    assert layout_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    n_docs = read_input(spark, any_corpus, "documents").count()
    assert 0.6 * n_docs <= layout_df.filter("piece = 0").count() <= n_docs

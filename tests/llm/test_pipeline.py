"""Stage-by-stage pipeline tests on a corpus with one injected defect per cleaning stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwarden.sources.scratch import materialize
from tests.llm.corpora import documents, edge_case_rows, generate_text, table
from tests.support import assert_same_rows


def write_input_tables(spark, data_dir, rows, benchmark_rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, {"item_id": "bigint", "text": "string"}, benchmark_rows)
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir), docs_df


def test_each_stage_removes_its_injected_defect_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(19)
    languages = rng.choices(["en", "fr", "de"], k=90)
    clean_rows = [
        (n, generate_text(rng, 120, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(languages)
    ]
    benchmark_text = generate_text(rng, 12)
    unique_text = generate_text(rng, 100, languages[1])
    injected_rows = [
        (100, generate_text(rng, 120, "ru"), None, "s0"),
        (101, f"{clean_rows[0][1]} extra", languages[0], "s0"),
        (102, f"{unique_text}:{clean_rows[1][1][:400]}", languages[1], "s0"),
        (103, f"{generate_text(rng, 80)} {benchmark_text}", "en", "s0"),
    ]
    data_dir, docs_df = write_input_tables(
        spark, tmp_path, clean_rows + injected_rows, [(1, benchmark_text)]
    )

    sizes_by_stage = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(
            [row[:4] for row in docs_df.filter("doc_id < 100").collect()], clean_rows
        )
        sizes_by_stage.append(
            dict(docs_df.filter("doc_id >= 100").select("doc_id", "n_chars").collect())
        )
    assert list(map(sorted, sizes_by_stage)) == [
        [101, 102, 103],
        [102, 103],
        [102, 103],
        [102],
    ]
    assert [sizes[102] - len(unique_text) for sizes in sizes_by_stage] == [
        401,
        401,
        1,
        1,
    ]

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert not {row.doc_id for row in mixed_rows} & {100, 101, 103}
    source_counts = Counter(row.source for row in mixed_rows)
    assert [source_counts[f"s{n}"] for n in range(3)] == pytest.approx(
        [15, 30, 45], abs=1
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    data_dir, docs_df = write_input_tables(
        spark, tmp_path, edge_case_rows(), [(1, "one"), (None, None)]
    )
    expected = {
        "language_id": {-9: 0, -8: 0, -7: 0, -4: 1, -3: 2, -2: 2, None: 1},
        "jaccard_join": {-9: 1, -8: 1, -7: 1, -4: 1, -3: 1, -2: 2, None: 2},
        "suffix_dedup": {-9: 1, -8: 1, -7: 1, -4: 1, -3: 2, -2: 2, None: 2},
        "decontamination": {-9: 1, -8: 1, -6: 0, -4: 1, -3: 2, -2: 2, None: 2},
        "source_mixing": {-9: 0, -8: 0, -7: 0, -5: 3, -4: 1, -3: 6, -2: 6},
    }[name]
    row_counts = Counter(
        row.doc_id for row in stage(spark, docs_df, data_dir).collect()
    )
    assert {doc_id: row_counts[doc_id] for doc_id in expected} == expected
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []

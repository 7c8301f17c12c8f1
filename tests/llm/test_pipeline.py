from unittest.mock import patch

from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from postlake.llm.tables import DOCUMENT_COLUMNS, SCHEMAS, default_tokenizer_path
from postlake.sources import scratch
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 20)


def make_multiline_text(seed, n_lines, words_per_line=40):
    return "\n".join(generate_text((seed, i), words_per_line) for i in range(n_lines))


def write_corpus(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    for table_name, table_rows in (
        ("documents", rows),
        ("benchmark", [(1, BENCHMARK_ITEM)]),
    ):
        df = spark.createDataFrame(table_rows, SCHEMAS[table_name])
        df.coalesce(2).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    passage = make_multiline_text("passage", 3)
    original = generate_text("original", 300)
    long_text = generate_text("long", 150_000)
    cases = {
        1: (make_multiline_text(1, 4), make_multiline_text(1, 4)),
        2: (None, None),
        3: ("123 456", None),
        4: (generate_text(4, 50, letters="жзийклмн"), None),
        5: (
            f"{make_multiline_text(5, 2)}\n{passage}",
            f"{make_multiline_text(5, 2)}\n{passage}",
        ),
        6: (f"{passage}\n{make_multiline_text(6, 2)}", make_multiline_text(6, 2)),
        7: (make_multiline_text(1, 4), None),
        8: (original, original),
        9: (f"{original} with an ending", None),
        10: (f"{generate_text(10, 50)} {BENCHMARK_ITEM}", None),
        11: (f"{long_text} {BENCHMARK_ITEM}.", f"{long_text} ."),
    }
    data_dir = write_corpus(
        spark, tmp_path, {doc_id: case[0] for doc_id, case in cases.items()}
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in rows} == {
        doc_id: expected for doc_id, (_, expected) in cases.items() if expected
    }
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, {})
    text = make_multiline_text("odd", 3)
    rows = [(None,) * 5, (1, "", "xx", "a", 0), *[(2, text, "xx", None, len(text))] * 2]
    rows.append((3, f"{text}\nend", None, "a", len(text) + 4))
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(1)
    docs_df = with_conflicting_columns(
        docs_df, "n_hit", "lang_pred", "token_ids", "n_removed_lines"
    )
    all_ids = [None, 1, 2, 2, 3]
    expected_ids = [[2, 2, 3], all_ids, [1, 2], all_ids, all_ids]
    for (_, stage), doc_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, expected_ids, strict=True
    ):
        result_df = stage(spark, docs_df, data_dir)
        assert_same_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in doc_ids])
        if stage is not corpus_pipeline.encode_tokens:
            assert result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
            assert result_df.filter(col("n_chars") != length("text")).isEmpty()


def test_scratch_dir_retains_only_result_and_dedup_decisions(spark, tmp_path):
    original = generate_text("original", 300)
    texts = {
        1: make_multiline_text(1, 4),
        2: make_multiline_text(1, 4),
        3: original,
        4: f"{original} with an ending",
    }
    data_dir = write_corpus(spark, tmp_path, texts)
    scratch_dir = tmp_path / "shared"
    with patch.object(scratch, "shared_folder", return_value=str(scratch_dir)):
        result_df = corpus_pipeline.run(spark, data_dir)
    remaining_table_columns = sorted(
        spark.read.parquet(str(path)).columns for path in scratch_dir.iterdir()
    )
    assert remaining_table_columns == [
        ["digest", "first", "size"],
        result_df.columns,
        ["document", "spans"],
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect()

from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm.pieces import resolve_model_path
from riskloom.llm.queries import PIECE_MODEL
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    load_sample_table,
    load_sample_texts,
    add_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    collect_rows,
    table,
    write_parquet,
)


def test_each_stage_transforms_previous_stage_output(spark):
    sample_dir = data_dir("sf0.01")
    long_text = " ".join(load_sample_texts().values()).replace("\n", " ")
    edge_case_df = table(
        spark, add_edge_case_rows({9000: long_text})[0], "doc_id long, text string"
    )
    docs_df = read_table(spark, sample_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "ids"]}
    )
    schema, stage_outputs = docs_df.dtypes, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, sample_dir))
        assert docs_df.dtypes == schema
        stage_outputs.append(dict(collect_rows(docs_df["doc_id", "text"])))
    quality_filtered, line_deduped, near_deduped, decontaminated = stage_outputs

    labels = load_sample_table("labels", "doc_id", "quality", "sf0.01")
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels.items()
    ) > 0.95 * len(labels)
    assert (
        line_deduped.keys() == quality_filtered.keys() - {None}
        and line_deduped.items() - quality_filtered.items()
    )
    assert decontaminated.items() < near_deduped.items() < line_deduped.items()
    assert len(set(near_deduped.values())) == len(near_deduped)
    items = load_sample_table("benchmark", "item_id", "text", "sf0.01").values()
    assert not any(item in text for text in decontaminated.values() for item in items)
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    tokenizer = SentencePieceProcessor(model_file=resolve_model_path(PIECE_MODEL))
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, sample_dir)[
        "doc_id", "ids", "round_trips"
    ]
    assert_rows_equal(
        tokens_df,
        [
            (doc_id, tokenizer.encode(text), True)
            for doc_id, text in decontaminated.items()
        ],
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], "doc_id long, text string")
    write_parquet(tmp_path / "labels.parquet", [], "doc_id long, quality int")
    write_parquet(tmp_path / "benchmark.parquet", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.llm.line_dedup import LineIndex, drop_duplicate_lines
from riskloom.llm.queries import REPEATED_LINES_SQL, repeated_lines
from riskloom.llm.tasks import to_local_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    generate_text,
    add_edge_case_rows,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    get_physical_plan,
)

RESULT_COLUMNS = ["document.doc_id", "document.text", "n_lines", "n_dropped"]


def brute_force_line_dedup(texts: dict[int, str]) -> list[tuple]:
    first_doc_ids, result = {}, []
    for doc_id, text in sorted(texts.items()):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def generate_texts(num_docs: int) -> dict[int, str]:
    rng = random.Random(1)
    line_pool = [generate_text(n, n % 5) for n in range(80)]
    return {
        n: "\n".join(["a line in every text", *rng.choices(line_pool, k=6)])
        for n in range(num_docs)
    }


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force_for_any_batch_count(spark, batches):
    texts = generate_texts(40) | {
        -5: "twice in the first\ntwice in the first\nnine only\nÉcole élémentaire\n",
        50: " \tTWICE in the First\r\nnine only\nécole élémentaire\n\xa0twice in the first",
        51: "twice in the first\n\x0bÉCOLE éLéMENTAIRE\x0c",
        52: "\n".join(f"line number {n}" for n in range(30_000)),
        53: "\n".join(f"line number {2 * n}" for n in range(30_000)),
    }
    rows, resolved_texts = add_edge_case_rows(texts)
    docs_df = create_documents_df(spark, rows)
    result_df = drop_duplicate_lines(docs_df, batches)
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force_line_dedup(resolved_texts)
    )
    assert result_df.select("document.*").columns == docs_df.columns
    assert_rows_equal(
        result_df.select("document.*").select(CONFLICTING_COLUMN_NAMES).distinct(),
        [CONFLICTING_COLUMN_NAMES],
    )


def test_index_persists_compacts_and_replays_batches_idempotently(spark, tmp_path):
    texts = generate_texts(20)
    expected = brute_force_line_dedup(texts)
    for batch in (0, 1, 1, 2, 3):
        doc_ids = range(5 * batch, 5 * batch + 5)
        index = LineIndex(spark, str(tmp_path), fanout=2)
        result_df = index.add_batch(
            create_documents_df(spark, [(n, texts[n]) for n in doc_ids])
        )
        assert_rows_equal(
            result_df.select(RESULT_COLUMNS), [expected[n] for n in doc_ids]
        )
    assert [run.level for run in index.runs()] == [2, 0]
    compacted_run = index.runs()[0]
    paths = Path(to_local_path(compacted_run.path)).glob("*.parquet")
    hashes_per_file = [pq.read_table(path)["hash"].to_pylist() for path in paths]
    assert 0 < len(hashes_per_file) <= compacted_run.buckets and all(
        hashes == sorted(set(hashes)) for hashes in hashes_per_file
    )
    assert not [
        entry for entry in spark.catalog.listTables() if "line_run" in entry.name
    ]
    assert "Exchange" not in get_physical_plan(
        index._read(index.runs()[0]).groupBy("hash").count()
    )


def test_ignores_uncommitted_run(spark, tmp_path, crash_before_publishing):
    index = LineIndex(spark, str(tmp_path))
    with crash_before_publishing():
        index.add_batch(create_documents_df(spark, [(1, "a line of some length")]))
    result_df = index.add_batch(
        create_documents_df(spark, [(2, "a line of some length")])
    )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), [(2, "a line of some length", 1, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).count() == 0


def test_sample_report_matches_sql(spark):
    sample_dir = data_dir("sf0.01")
    assert_matches_sql(
        repeated_lines(spark, sample_dir), REPEATED_LINES_SQL, sample_dir
    )

from riskloom.session import release_memory
from riskloom.storage.scratch import materialize
from tests.support import assert_rows_equal


def test_release_memory_keeps_referenced_dataframes_readable(spark):
    counts_df = materialize(
        spark.range(10).selectExpr("id % 2 as parity").groupBy("parity").count()
    )
    release_memory(spark)
    assert_rows_equal(counts_df, [(0, 5), (1, 5)])

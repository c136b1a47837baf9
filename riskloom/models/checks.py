"""Training data validation, run before fitting in order to fail fast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.errors import NotTrainableError
from riskloom.operators.splits import ClassCounts, class_count_aggregates


def compute_training_checks(
    customers: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row with counts of customers, classes, null cells and all-null features."""
    customer_count = F.count("*")
    class_count = sum((size > 0).cast("int") for size in class_count_aggregates())
    return customers.agg(
        customer_count.alias("customer_count"),
        class_count.alias("class_count"),
        sum(customer_count - F.count(name) for name in numeric_cols).alias(
            "null_cells"
        ),
        sum((F.count(name) == 0).cast("int") for name in numeric_cols).alias(
            "empty_features"
        ),
    ).withColumn("passed", expr("class_count = 2 and empty_features = 0"))


def require_trainable(customers: DataFrame, numeric_cols: Sequence[str]) -> ClassCounts:
    """Return the class counts, or raise ``NotTrainableError`` listing every failed check."""
    negatives, positives, *non_null_counts = customers.agg(
        *class_count_aggregates(), *map(F.count, numeric_cols)
    ).first()
    failures = []
    if not (negatives and positives):
        failures.append("the label has fewer than two classes")
    if all_null_cols := [
        name for name, count in zip(numeric_cols, non_null_counts) if not count
    ]:
        failures.append(f"no customer has a value for {', '.join(all_null_cols)}")
    if failures:
        raise NotTrainableError(f"cannot train: {'; '.join(failures)}")
    return ClassCounts(negatives, positives)

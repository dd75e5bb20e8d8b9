"""Data quality reports for the bronze and silver layers, and named validation rules."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.dates import parse_date_prefix
from searchlens.functions.text import normalize_term
from searchlens.operators.bundling import DAY, KEY_INDEX, aggregate_days, reduce_by

Rules = Mapping[str, Column | str]

ALL_RULES = "all"
SILVER_RULES: Rules = {
    "valid_interest": "interest_value >= 0",
    "valid_keyword": "keyword IS NOT NULL",
    "valid_date": "date IS NOT NULL",
}


def build_rule_conditions(rules: Rules) -> dict[str, Column]:
    """Convert each rule (Column or SQL string) to a condition where null fails. ``all`` holds if every rule passes."""
    if ALL_RULES in rules:
        raise ValueError(f"The rule name {ALL_RULES!r} is reserved.")
    conditions = {
        name: F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))
        for name, rule in rules.items()
    }
    return conditions | {ALL_RULES: reduce(and_, conditions.values(), F.lit(True))}


def expect_or_drop(df: DataFrame, rules: Rules = SILVER_RULES) -> DataFrame:
    """Keep the rows that pass every rule."""
    return df.filter(build_rule_conditions(rules)[ALL_RULES])


def expectation_counts(df: DataFrame, rules: Rules = SILVER_RULES) -> DataFrame:
    """Count the rows that pass and fail each rule, and all rules combined, in a single scan."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(condition).alias("passed"),
            (F.count("*") - F.count_if(condition)).alias("failed"),
        )
        for name, condition in build_rule_conditions(rules).items()
    ]
    return df.agg(F.array(*rule_counts).alias("outcomes")).select(F.inline("outcomes"))


def quality_report(bronze: DataFrame) -> DataFrame:
    """Count nulls, negative values and duplicate keys in bronze in a single scan.

    ``expected_silver_rows`` subtracts those counts from the total. The counts overlap and are computed before
    normalization, so the exact ``actual_silver_rows`` is also reported.
    """
    value = F.col("interest_value")
    value_checks = {
        "null_interest": value.isNull(),
        "negative_interest": value < 0,
        "usable": value >= 0,
    }

    def aggregate_blocks(points: pa.Table) -> pa.Table:
        """Sum by weekday and 64-week block. Each raw key occurs once, so summing the day bits yields a bitmap."""
        week, weekday = np.divmod(
            points[DAY].fill_null(0).to_numpy().astype(np.int64), 7
        )
        is_usable = points[DAY].is_valid().to_numpy() & (
            points["usable"].to_numpy() > 0
        )
        columns = {
            name: points[name].cast(pa.int64())
            for name in points.column_names
            if name != DAY
        } | {
            "block": week // 64 * 7 + weekday,
            "raw_keys": np.ones_like(week),
            "usable_days": is_usable.astype(np.int64) << week % 64,
        }
        return reduce_by(pa.table(columns), [KEY_INDEX, "block"], "sum")

    # Split the raw date into a day and a suffix (the whole string if unparseable). Days are counted with bitmaps.
    date_suffix = F.when(F.col("day").isNull(), F.col("date")).otherwise(
        F.substr("date", F.lit(11))
    )
    flagged = bronze.withColumn("day", parse_date_prefix(F.col("date"))).select(
        "keyword",
        "geo",
        date_suffix.alias("remainder"),
        F.unix_date("day").alias(DAY),
        *(
            F.coalesce(condition, F.lit(False)).alias(name)
            for name, condition in value_checks.items()
        ),
    )
    block_schema = ", ".join(
        f"{name} long" for name in ("block", *value_checks, "raw_keys", "usable_days")
    )
    raw_counts = (
        aggregate_days(
            flagged,
            ["keyword", "geo", "remainder"],
            "sum",
            aggregate_blocks,
            block_schema,
        )
        .withColumn("total_rows", sum(map(F.col, value_checks)))
        .withColumn(
            "null_keyword",
            F.when(F.col("keyword").isNull(), F.col("total_rows")).otherwise(0),
        )
        .withColumn(
            "null_date",
            F.when(F.col("remainder").isNull(), F.col("total_rows")).otherwise(0),
        )
        .withColumn(
            "valid_days", F.when(F.col("keyword").isNotNull(), F.col("usable_days"))
        )
    )
    defect_cols = ["null_keyword", "null_date", "null_interest", "negative_interest"]
    count_cols = ["total_rows", *defect_cols, "raw_keys"]
    normalized = raw_counts.groupBy(normalize_term("keyword"), "geo", "block").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.bit_count(F.bit_or("valid_days")).alias("silver_keys"),
    )
    return normalized.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in [*count_cols, "silver_keys"]
        )
    ).select(
        "total_rows",
        *defect_cols,
        (F.col("total_rows") - F.col("raw_keys")).alias("duplicates"),
        (F.col("raw_keys") - sum(map(F.col, defect_cols))).alias(
            "expected_silver_rows"
        ),
        F.col("silver_keys").alias("actual_silver_rows"),
    )


def bronze_counts(bronze: DataFrame) -> DataFrame:
    """Count rows per keyword group and geo, adding the table's total row count to each result row."""
    total = bronze.agg(F.count("*")).scalar()
    return (
        bronze.groupBy("category", "geo")
        .agg(F.count("*").alias("row_count"))
        .withColumn("total_rows", total)
    )


def silver_profile(silver: DataFrame) -> DataFrame:
    """Profile each keyword group: row count, distinct keyword count, date range and mean interest."""
    return silver.groupBy("category").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("keyword").alias("unique_keywords"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.avg("interest_value").alias("avg_interest"),
    )

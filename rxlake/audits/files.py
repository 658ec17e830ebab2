"""Check the numbered lines of raw CSV files for errors that permissive parsing would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.functions.csv_lines import ends_inside_quotes, field_count, field_values
from rxlake.operators.joins import lookup_join
from rxlake.schemas import REQUIRED_COLUMNS
from rxlake.sources.landing import FILE, first_line, written_lines


def _join_sorted(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")


def check_headers(lines: DataFrame) -> DataFrame:
    """Report missing required columns and extra columns in each file's header."""
    files = (
        written_lines(lines)
        .groupBy(FILE)
        .agg(*first_line(), F.count("*").alias("lines"))
    )
    names = F.col("names")
    required = F.lit(REQUIRED_COLUMNS)
    missing = F.array_except(required, names)
    return files.withColumn("names", field_values(F.lower("header"))).select(
        *FILE,
        F.size(names).alias("n_columns"),
        (F.col("lines") - 1).alias("data_lines"),
        _join_sorted(missing).alias("missing_columns"),
        _join_sorted(F.array_except(F.array_remove(names, ""), required)).alias(
            "extra_columns"
        ),
        (F.size(missing) == 0).alias("usable"),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Find data lines with a repeated header, an unclosed quote or the wrong number of fields."""
    lines = written_lines(lines)
    headers = lines.groupBy(FILE).agg(*first_line())
    headers = headers.withColumn("expected_fields", field_count(F.col("header")))
    text = F.col("line_text")
    actual = F.col("n_fields")
    expected = F.col("expected_fields")
    problem = (
        F.when(text == F.col("header"), "repeated_header")
        .when(ends_inside_quotes(text), "unclosed_quote")
        .when(
            actual != expected,
            F.when(actual < expected, "too_few_fields").otherwise("too_many_fields"),
        )
    )
    return (
        lookup_join(lines, headers, FILE)
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("n_fields", field_count(text))
        .select(
            "file_name",
            "line_no",
            "file_year",
            problem.alias("problem"),
            actual,
            expected,
            text,
        )
        .filter(F.col("problem").isNotNull())
    )

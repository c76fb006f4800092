"""Tests that a line is removed as boilerplate exactly when it appears on enough distinct sites."""

from pyspark.sql.functions import col, explode, length, lit, sequence

from footfall.llm import queries
from footfall.llm.boilerplate import (
    remove_boilerplate,
    trim_boilerplate,
    find_boilerplate_lines,
)
from tests.compare import assert_rows_equal, make_df, to_records
from tests.llm import corpus

# (doc_id, site, text, expected cleaned text with min_sites=3)
CASES = [
    (1, "a", "Menu\nown words\n\nOurs\nOurs", "own words\n\nOurs\nOurs"),
    (2, "a", "Ours\nTwo sites\n  Menu\r\n", "Ours\nTwo sites\n"),
    (3, "b", "Two sites\n\nMenu\nmenu", "Two sites\n\nmenu"),
    (3, "b", "Two sites\n\nMenu\nmenu", "Two sites\n\nmenu"),
    (3, "c", "Menu\n\nMenu", ""),
    (4, None, "Two sites\nMenu", "Two sites"),
    (None, "d", "Menu\nno id", "no id"),
    (None, "d", "Menu\n" * 50_000 + "last", "last"),
    (5, "e", "", ""),
    (6, "f", None, None),
]


def cases(spark):
    df = make_df(
        spark, [case[:3] for case in CASES], "doc_id long, source string, text string"
    )
    return corpus.with_clashing_columns(df, "n_lines")


def test_query_matches_reference_sql(spark, large_data):
    result = queries.texts_without_boilerplate(spark, large_data)
    corpus.assert_equals_statement(
        result, "texts_without_shared_lines", documents=large_data
    )


def test_removes_boilerplate_from_edge_case_rows(spark):
    result = remove_boilerplate(cases(spark), min_sites=3)
    assert_rows_equal(
        result.select("doc_id", "text"), [(case[0], case[3]) for case in CASES]
    )
    counts_df = result.filter("doc_id IN (1, 5, 6)").select(
        "n_lines", "n_removed_lines"
    )
    assert_rows_equal(counts_df, [(5, 1), (0, 0), (0, 0)])
    corpus.assert_extra_columns_preserved(to_records(result))
    assert remove_boilerplate(cases(spark).limit(0)).collect() == []


def test_trim_preserves_boilerplate_only_texts_and_updates_lengths(spark):
    df = cases(spark).withColumn("n_chars", length("text"))
    result = trim_boilerplate(df, min_sites=3)
    assert result.dtypes == df.dtypes
    expected_texts = [cleaned or text for _, _, text, cleaned in CASES]
    expected_lengths = [None if text is None else len(text) for text in expected_texts]
    assert_rows_equal(
        result.select("text", "n_chars"), zip(expected_texts, expected_lengths)
    )
    corpus.assert_extra_columns_preserved(to_records(result), "n_lines")


def test_results_are_exact_with_low_precision_sketch(spark):
    site_counts = [1, 500, *range(980, 1020), 5000]
    df = make_df(spark, [(count,) for count in site_counts], "line long")
    df = df.withColumn("site", explode(sequence(col("line") + 1, col("line") * 2)))
    duplicated_df = df.withColumn("key", explode(lit([1, 2])))
    result = find_boilerplate_lines(duplicated_df, min_sites=1000, sketch_bits=8)
    assert_rows_equal(result, [(count,) for count in site_counts if count >= 1000])

"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.decontamination import (
    find_closest_match,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.compare import assert_rows_equal, make_df, to_records
from tests.llm import corpus


def reference_substring_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, start=1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


def test_query_flags_documents_containing_benchmark_items(spark, large_data):
    items = to_records(queries.read_table(spark, large_data, "benchmark"))
    texts = [text.lower() for text in corpus.sample_texts(large_data)]
    num_fuzzy_only = 0
    for row in to_records(queries.benchmark_leaks(spark, large_data)):
        exact_ids = {
            item["item_id"]
            for item in items
            if item["text"].lower() in texts[row["doc_id"]]
        }
        assert exact_ids <= set(row["item_ids"]) and row["contaminated"] == bool(
            row["item_ids"]
        )
        num_fuzzy_only += row["contaminated"] and not exact_ids
    assert num_fuzzy_only < 0.001 * len(texts)


@pytest.mark.parametrize("block_bytes", [10**6, 700])
def test_edited_items_match_only_within_max_edit_distance(spark, block_bytes):
    items = [
        corpus.generate_text(length, seed=length)
        for length in (4, 5, 7, 15, 33, 80, 130)
    ]
    texts = [
        f"{corpus.generate_text(n % 3 * 9, n)} {corpus.apply_random_edits(item, edits, n)} {corpus.generate_text(n % 4, -n)}"
        for n, item in enumerate(items * 3, start=200)
        for edits in {0, len(item.split()) // 5, len(item.split()) // 4 + 1}
    ]
    matches = [
        (
            doc_id,
            item_id,
            len(item.split()),
            *reference_substring_edit_distance(item.split(), text.split()),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    df = corpus.documents(spark, enumerate(texts))
    items_df = benchmark(spark, enumerate(items))
    leaks_df = with_benchmark_matches(df, items_df, block_bytes=block_bytes).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert_rows_equal(
        leaks_df.drop("line"), [match for match in matches if match[3] <= match[2] // 5]
    )


def test_handles_edge_cases_normalization_and_single_line_matches(spark):
    first = corpus.generate_text(12, 1)
    second = corpus.generate_text(30, 2)
    long_text = corpus.generate_text(100_000, 3)
    item = f"{first}\nshort line\n{second}"
    items_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, "x y z")]
    )
    head = " ".join(first.split()[:6])
    tail = " ".join(first.split()[6:])
    clean = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, "short line", head, tail, long_text]),
        (50, "fine"),
    ]
    contaminated = [
        (50, item.upper().replace(" ", " | ")),
        (None, first),
        *[(51, f"{long_text} X-Y-Z")] * 2,
    ]
    df = corpus.with_clashing_columns(
        corpus.documents(spark, clean + contaminated), "leaks"
    )

    clean_df = drop_contaminated(df, corpus.with_clashing_columns(items_df))
    assert_rows_equal(clean_df.select("doc_id", "text"), clean)
    corpus.assert_extra_columns_preserved(to_records(clean_df), "leaks")
    leaks_df = with_benchmark_matches(df, items_df).selectExpr(
        "doc_id", "inline(leaks)"
    )
    expected = [
        (50, 1, None),
        (50, 1, 0),
        (50, 1, 2),
        (None, 1, 0),
        *[(51, None, None)] * 2,
    ]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "line"), expected)


def test_handles_empty_input(spark):
    df = corpus.documents(spark, [(1, "a b c")])
    items_df = benchmark(spark, [(1, "a b c")])
    assert_rows_equal(with_benchmark_matches(df, items_df.limit(0)), [(1, "a b c", [])])
    assert with_benchmark_matches(df.limit(0), items_df).collect() == []

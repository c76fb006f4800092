"""Remove boilerplate lines shared by many sites, such as banners, footers and licence notices."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.columns import document_key, join_lookup, index_range, evaluate_once
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import materialize

MIN_SITES = 10

# Log2 of the number of HyperLogLog registers; this value gives a standard error of about 3%.
SKETCH_BITS = 10

# An estimate is trusted if it is this many standard errors away from the threshold.
ERROR_MARGIN_SIGMAS = 6

_WHITESPACE = " \t\v\f\r"


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_column: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove from `text` every line that appears on at least `min_sites` distinct sites.

    Lines are split on line feeds and compared by a 64-bit hash, ignoring surrounding whitespace.
    Blank lines are kept. A site counts once per line, regardless of duplicate lines or rows; a null
    site doesn't count, but its documents are still cleaned. Null text stays null, and text that is
    entirely boilerplate becomes empty. IDs may be null or duplicated. `n_lines` and
    `n_removed_lines` are added or replaced; other columns are unchanged.
    """
    df, cleaned_column = _with_cleaned_text(
        documents, _find_lines_to_remove(documents, min_sites, site_column, sketch_bits)
    )
    fields = ("text", "n_lines", "n_removed_lines")
    return df.withColumns({field: col(cleaned_column)[field] for field in fields}).drop(
        cleaned_column
    )


def trim_boilerplate(
    documents: DataFrame, min_sites: int = MIN_SITES, site_column: str = "source"
) -> DataFrame:
    """Clean texts like `remove_boilerplate`, but skip those that are entirely boilerplate.

    Such a text is a document copied across many sites rather than a page template. It is left
    intact so that deduplication can keep one copy. No columns are added; an existing `n_chars`
    column is updated where the text changes.
    """
    df, cleaned_column = _with_cleaned_text(
        documents, _find_lines_to_remove(documents, min_sites, site_column, SKETCH_BITS)
    )
    updates = {"text": col(cleaned_column)["text"]}
    if "n_chars" in documents.columns:
        updates["n_chars"] = length(updates["text"]).cast(
            documents.schema["n_chars"].dataType
        )
    should_update = (col(cleaned_column)["n_removed_lines"] > 0) & updates[
        "text"
    ].rlike(r"\S")
    return df.withColumns(
        {
            name: when(should_update, value).otherwise(col(name))
            for name, value in updates.items()
        }
    ).drop(cleaned_column)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line` with at least `min_sites` distinct values of `site`.

    The `key` column identifies each input row's document. Tasks pre-aggregate to one HyperLogLog
    sketch per line, so very frequent lines cause no skew. Only lines whose estimate is within the
    error margin of the threshold are counted exactly.
    """
    lines = lines.filter(col("site").isNotNull())
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    approx_counts = lines.groupBy("line").agg(
        hll_sketch_estimate(sketch).alias("sites")
    )
    margin = math.ceil(
        ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    candidates = materialize(approx_counts.filter(col("sites") >= min_sites - margin))

    above_margin = col("sites") > min_sites + margin
    borderline = _find_line_occurrences(
        candidates.filter(~above_margin).select("line"), lines
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    return (
        candidates.filter(above_margin)
        .union(exact_counts)
        .filter(col("sites") >= min_sites)
        .select("line")
    )


def _find_lines_to_remove(
    documents: DataFrame, min_sites: int, site_column: str, sketch_bits: int
) -> DataFrame:
    """Return the boilerplate line indices (`numbers`) for each document that has any."""
    hashed = documents.select(
        document_key().alias("key"),
        col(site_column).alias("site"),
        transform(_split_lines(), _line_hash).alias("hashes"),
    )
    exploded = posexplode("hashes").alias("number", "line")
    lines = (
        materialize(hashed)
        .select("key", "site", exploded)
        .filter(col("line").isNotNull())
    )
    to_remove = _find_line_occurrences(
        find_boilerplate_lines(lines, min_sites, sketch_bits), lines
    )
    return to_remove.groupBy("key").agg(collect_set("number").alias("numbers"))


def _find_line_occurrences(target_lines: DataFrame, lines: DataFrame) -> DataFrame:
    return join_skewed(lines, target_lines, ["line"], "left_semi", spread_by="key")


def _with_cleaned_text(
    documents: DataFrame, removals: DataFrame
) -> tuple[DataFrame, str]:
    """Add a struct of cleaned text and line counts; return the DataFrame and the column name."""
    df, column = join_lookup(documents, document_key(), removals)
    inputs = struct(
        _split_lines().alias("lines"), col(column)["numbers"].alias("removed")
    )
    lines = col(column)["lines"]
    removed_indices = col(column)["removed"]
    retained_indices = array_except(index_range(size(lines)), removed_indices)
    cleaned_text = array_join(
        transform(retained_indices, lambda i: get(lines, i)), "\n"
    )
    cleaned = struct(
        when(removed_indices.isNull(), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        when(col("text") != "", size(lines)).otherwise(0).cast("long").alias("n_lines"),
        coalesce(array_size(removed_indices), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )
    return (
        df.withColumn(column, evaluate_once(inputs)).withColumn(
            column, evaluate_once(cleaned)
        ),
        column,
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(_WHITESPACE))
    return when(trimmed != "", xxhash64(trimmed))

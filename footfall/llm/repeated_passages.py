"""Exact substring deduplication: remove long word sequences that occur more than once in the corpus.

Querying every shard's index with every document would be quadratic in the corpus size, so data is
sharded by content. Each sliding window of words selects one of its n-grams as an anchor
(minimizer), based only on the window's content, and consecutive windows with the same anchor form a
passage. Identical windows therefore share an anchor: a passage is indexed and searched only in its
anchor's shard, and passages with a unique anchor can be skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from footfall.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
)
from footfall.llm.batches import split_batches, iter_text_slices, rebatch_by_key
from footfall.llm.columns import document_key, join_lookup, text_or_empty
from footfall.llm.fm_index import SEPARATOR, FmIndex
from footfall.llm.words import (
    PhraseHashes,
    Words,
    dictionary_encode,
    split_words,
    from_utf8_bytes,
)
from footfall.operators.joins import join_salted, join_skewed, with_group_aggregates
from footfall.operators.partitions import repartition_for_compute
from footfall.sources.parquet import overwrite_table
from footfall.sources.scratch import materialize, temporary_folder

# Approximate number of passages per FM-index.
PASSAGES_PER_SHARD = 8192

# An anchor is a hot key ("crowded") if fewer than this many anchors of its size fit in a shard.
_ANCHORS_PER_SHARD = 32

# N-gram size for anchor selection: a window's minimum-hash n-gram determines the anchor position.
_RANKED_WORDS = 4

_PASSAGE_KEY = ["anchor", "content"]
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, passages_per_shard: int = PASSAGES_PER_SHARD
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within a document, along with each word's trailing whitespace. Adds
    or replaces `n_words`, `n_removed` and `spans` (`start` and `end` as zero-based word offsets);
    other columns are preserved. A null text stays null and has no words. Every row is treated as a
    document even if its id is null or duplicated, so duplicate rows count as repeats of each other.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = documents.select(document_key().alias("key"), text_or_empty())
    candidates = _find_candidate_passages(texts, window)
    distinct_passages = _deduplicate_passages(
        candidates, passages_per_shard // _ANCHORS_PER_SHARD
    )
    repeats = materialize(
        _find_passage_repeats(
            _with_text(distinct_passages, texts), window, passages_per_shard
        )
    )
    span = struct(
        *((col("first_word") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    repeats_by_doc = join_salted(
        candidates, repeats, _PASSAGE_KEY, "inner", spread_by="key"
    ).groupBy("key")
    spans = materialize(
        repeats_by_doc.agg(sort_array(collect_set(span)).alias("spans"))
    )

    joined, lookup_col = join_lookup(documents, document_key(), spans)
    cleaned = arrow_udf(_clean_texts, _CLEANED_SCHEMA)(
        text_or_empty(), col(lookup_col)["spans"]
    )
    added_columns = {
        name: col(lookup_col)[name] for name in ("n_words", "n_removed", "spans")
    }
    text = when(col("text").isNotNull(), col(lookup_col)["text"])
    return (
        joined.withColumn(lookup_col, cleaned)
        .withColumns({"text": text, **added_columns})
        .drop(lookup_col)
    )


def extract_anchored_passages(words: Words, window: int) -> pa.ListArray:
    """Return each text's passages as `first_word`, `length`, and `anchor` and `content` hashes.

    Anchor selection follows Groot Koerkamp and Pibiri, "The mod-minimizer" (2024), which yields
    long anchors at low density: for 35-word windows, one 20-word anchor about every 11 words.
    """
    ngram_hashes = PhraseHashes(words.hashes())
    ngram_size = min(_RANKED_WORDS, window)
    ngrams_per_window = window - ngram_size + 1
    period = max(ngrams_per_window // 2, 1)
    positions = np.arange(len(words.starts) - ngram_size + 1)
    minimizers = _sliding_minima(
        ngram_hashes.of(positions, ngram_size).view(np.int64) << 32 | positions,
        ngrams_per_window,
    )

    starts, offsets = words.windows(window)
    anchor_starts = starts + ((minimizers[starts] & 0xFFFFFFFF) - starts) % period
    runs = run_offsets(anchor_starts)
    starts = starts[runs[:-1]]
    lengths = np.diff(runs) + window - 1
    fields = {
        "first_word": (starts - words.offsets[words.text_of(starts)]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "anchor": ngram_hashes.of(anchor_starts[runs[:-1]], window - period + 1).view(
            np.int64
        ),
        "content": ngram_hashes.of(starts, lengths).view(np.int64),
    }
    return _build_list_array(np.searchsorted(runs, offsets), fields)


def find_repeated_intervals(
    passages: Words, has_duplicates: np.ndarray, window: int
) -> np.ndarray:
    """Return (passage, start, end) for each repeat of at least `window` words within a shard.

    Passages are queried against their own FM-index, so each one matches itself. A repeat therefore
    needs two occurrences, or just one if the passage represents several deduplicated copies.
    """
    word_ids = dictionary_encode([passages.strings()])[1] + 1
    sequence = np.insert(word_ids, passages.offsets[:-1], SEPARATOR)
    index = FmIndex(sequence, passages.counts.max())
    lengths = passages.counts
    passage_starts = lengths_to_offsets(lengths + 1)[:-1] + 1

    def find_matches(passage_idx: np.ndarray, end: np.ndarray) -> np.ndarray:
        match_lengths = index.matching_statistics(
            sequence, passage_starts[passage_idx] + end, 2 - has_duplicates[passage_idx]
        )
        return np.stack([passage_idx, end - match_lengths, end])

    # A passage's suffix match resolves every window it covers, which is usually all of them.
    suffix_matches = find_matches(np.arange(len(lengths)), lengths)
    unresolved_counts = np.minimum(suffix_matches[1], lengths - window)
    matches = np.hstack(
        [
            suffix_matches,
            find_matches(
                lengths_to_row_indices(unresolved_counts),
                concat_ranges(window, unresolved_counts),
            )[:, ::-1],
        ]
    )
    matches = matches[:, matches[2] - matches[1] >= window]
    _, longest_idx = np.unique(
        passage_starts[matches[0]] + matches[1], return_index=True
    )
    return matches[:, longest_idx]


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of a passage whose anchor occurs more than once."""
    with temporary_folder(texts.sparkSession) as temp_dir:
        fingerprints = overwrite_table(
            _fingerprint_passages(texts, window), f"{temp_dir}/marks"
        )
        passages = fingerprints.select("key", inline("passages"))
        anchor_counts = (
            fingerprints.select(explode("passages.anchor").alias("anchor"))
            .groupBy("anchor")
            .count()
        )
        repeated_anchors = materialize(
            anchor_counts.filter(col("count") > 1).select("anchor")
        )
        return materialize(
            join_salted(
                passages, repeated_anchors, ["anchor"], "inner", spread_by="key"
            )
        )


def _fingerprint_passages(texts: DataFrame, window: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            passages = extract_anchored_passages(split_words(batch["text"]), window)
            yield pa.record_batch({"key": batch["key"], "passages": passages})

    passages_ddl = "passages array<struct<first_word: int, length: int, anchor: long, content: long>>"
    return texts.mapInArrow(
        fingerprint_batches,
        StructType([texts.schema["key"], *StructType.fromDDL(passages_ddl)]),
    )


def _deduplicate_passages(
    candidates: DataFrame, hot_anchor_threshold: int
) -> DataFrame:
    """Deduplicate passages so that one shared by millions of documents is indexed only once."""
    distinct_passages = materialize(
        candidates.groupBy(*_PASSAGE_KEY, "length").agg(
            F.min(struct("key", "first_word")).alias("place"),
            (count("*") > 1).alias("copied"),
        )
    )
    hot_anchors = (
        distinct_passages.groupBy("anchor")
        .count()
        .filter(col("count") > hot_anchor_threshold)
    )
    with_counts = join_skewed(
        distinct_passages, hot_anchors, ["anchor"], "left", spread_by="content"
    )
    return with_counts.withColumn("crowded", col("count").isNotNull())


def _with_text(distinct_passages: DataFrame, texts: DataFrame) -> DataFrame:
    passage_struct = struct(
        *_PASSAGE_KEY, "crowded", "copied", "place.first_word", "length"
    )
    passages_by_doc = distinct_passages.groupBy("place.key").agg(
        collect_list(passage_struct).alias("wanted")
    )

    def extract_passage_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            passages = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            text_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()
            first_word = words.offsets[text_idx] + passages["first_word"].to_numpy()
            byte_lengths = (
                words.ends[first_word + passages["length"].to_numpy() - 1]
                - words.starts[first_word]
            )
            passage_texts = from_utf8_bytes(
                words.data[concat_ranges(words.starts[first_word], byte_lengths)],
                lengths_to_offsets(byte_lengths),
            )
            yield passages.select(range(4)).append_column(
                "text", passage_texts.cast(pa.string())
            )

    source_docs = (
        texts.join(passages_by_doc, "key")
        .dropDuplicates(["key"])
        .select("text", "wanted")
    )
    schema = "anchor long, content long, crowded boolean, copied boolean, text string"
    return source_docs.mapInArrow(extract_passage_texts, schema)


def _find_passage_repeats(
    passages: DataFrame, window: int, passages_per_shard: int
) -> DataFrame:
    """Return the repeated intervals of each distinct passage.

    Passages with a hot anchor are distributed across all shards to avoid skew. Their cross-shard
    repeats are detected by counting window hashes.
    """

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "shard", passages_per_shard):
            words = split_words(shard["text"])
            has_duplicates, has_hot_anchor = (
                np.asarray(shard[flag]) for flag in ("copied", "crowded")
            )
            passage_idx, start, end = find_repeated_intervals(
                words, has_duplicates, window
            )
            yield _build_interval_batch(
                shard, passage_idx, start, end, pa.nulls(len(passage_idx), pa.int64())
            )

            window_counts = has_hot_anchor * (words.counts - window + 1)
            passage_idx = lengths_to_row_indices(window_counts)
            start = concat_ranges(0, window_counts)
            window_hashes = PhraseHashes(words.hashes()).of(
                words.offsets[passage_idx] + start, window
            )
            yield _build_interval_batch(
                shard,
                passage_idx,
                start,
                start + window,
                pa.array(window_hashes.view(np.int64)),
            )

    shard_key = when(col("crowded"), col("content")).otherwise(col("anchor"))
    shards = repartition_for_compute(
        passages.withColumn("shard", shard_key), "shard"
    ).sortWithinPartitions("shard")
    schema = "anchor long, content long, start long, end long, unsettled long"
    intervals = materialize(shards.mapInArrow(search_shards, schema))
    unresolved = intervals.filter(col("unsettled").isNotNull())
    with_counts = with_group_aggregates(
        unresolved, ["anchor", "unsettled"], "content", uses=count("*")
    )
    cross_shard_repeats = with_counts.filter(col("uses") > 1).drop("uses")
    return (
        intervals.filter(col("unsettled").isNull())
        .union(cross_shard_repeats)
        .drop("unsettled")
    )


def _build_interval_batch(
    shard: pa.RecordBatch,
    passage_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    window_hashes: pa.Array,
) -> pa.RecordBatch:
    key_columns = {name: shard[name].take(passage_idx) for name in _PASSAGE_KEY}
    return pa.record_batch(
        {**key_columns, "start": start, "end": end, "unsettled": window_hashes}
    )


def _clean_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans(texts[rows], spans[rows]) for rows in iter_text_slices(texts)]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove word spans from each text. Spans must be sorted and may overlap."""
    words, text_idx = split_words(texts), pc.list_parent_indices(spans).to_numpy()
    start, end = (
        words.offsets[text_idx] + bound.to_numpy()
        for bound in spans.flatten().flatten()
    )
    end = np.maximum.accumulate(end)
    is_boundary = np.ones(len(start) + 1, dtype=bool)
    is_boundary[1:-1] = (start[1:] > end[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx, start, end = (
        text_idx[is_boundary[:-1]],
        start[is_boundary[:-1]],
        end[is_boundary[1:]],
    )

    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.text_starts[text_idx + 1]
    )
    keep_mask = np.ones(len(words.data), dtype=bool)
    keep_mask[concat_ranges(words.starts[start], byte_ends - words.starts[start])] = (
        False
    )
    keep_mask[words.text_starts[1:] - 1] = False
    cleaned_texts = from_utf8_bytes(
        words.data[keep_mask], lengths_to_offsets(keep_mask)[words.text_starts]
    )

    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    span_bounds = {
        "start": start - words.offsets[text_idx],
        "end": end - words.offsets[text_idx],
    }
    columns = {
        "text": cleaned_texts.cast(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(end - start)[offsets]),
        "spans": _build_list_array(offsets, span_bounds),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_list_array(
    offsets: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

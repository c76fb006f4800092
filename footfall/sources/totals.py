"""Incremental row counts for large tables, rescanning only the directories that changed."""

import re
from collections import defaultdict
from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit, regexp_extract

from footfall.sources.files import Files

# Captures a file's directory without the URI scheme, which Spark formats inconsistently.
_FOLDER_PATTERN = r"^[^/]*/+(.*)/"


def count_with_cache(
    df: DataFrame, conditions: Mapping[str, Column], cache_path: str
) -> DataFrame:
    """Return a single row with the count of rows matching each condition.

    `df` must be read directly from files. The JSON file at `cache_path` stores counts per directory
    (a date partition or shard), keyed by a fingerprint of its files. Cache hits skip the scan.
    """
    files = Files(df.sparkSession)
    fingerprints = _fingerprint_folders(df, files, ",".join(conditions))
    cache = files.read_json(cache_path) or {}
    counts = {key: cache[key] for key in fingerprints.values() if key in cache}
    changed_folders = [
        folder for folder, key in fingerprints.items() if key not in counts
    ]
    if changed_folders:
        folder = regexp_extract(
            df.metadataColumn("_metadata")["file_path"], _FOLDER_PATTERN, 1
        )
        per_folder = df.filter(folder.isin(changed_folders)).groupBy(folder)
        counts |= {
            fingerprints[name]: [0] * len(conditions) for name in changed_folders
        }
        for name, *values in per_folder.agg(
            *map(count_if, conditions.values())
        ).collect():
            counts[fingerprints[name]] = values
        files.write_json(cache_path, counts)
    totals = (
        sum(values[i] for values in counts.values()) for i in range(len(conditions))
    )
    columns = (
        lit(total).cast("long").alias(name) for name, total in zip(conditions, totals)
    )
    return df.sparkSession.range(1, numPartitions=1).select(*columns)


def _fingerprint_folders(df: DataFrame, files: Files, namespace: str) -> dict[str, str]:
    """Hash each directory's file names, size and modification time together with `namespace`."""
    by_folder = defaultdict(list)
    for file in sorted(df.inputFiles()):
        by_folder[re.match(_FOLDER_PATTERN, file)[1]].append(file)
    contents = {
        name: (namespace, paths, files.stamp(paths))
        for name, paths in by_folder.items()
    }
    return {
        name: sha256(repr(content).encode()).hexdigest()
        for name, content in contents.items()
    }

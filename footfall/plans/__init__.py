"""Jobs that maintain a directory of marts: daily runs, backfills and visitor erasure."""

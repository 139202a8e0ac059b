"""DataFrame operators: decoding, changelogs, as-of enrichment, rankings, event time, windows."""

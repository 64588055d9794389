"""DataFrame operators: staging, rollups, as-of rates, incremental merges,
type-2 snapshots and data-quality checks."""

"""End-to-end pipelines: the daily job, backfills, replays and fetch planning."""

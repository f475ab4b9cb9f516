"""Multi-stage jobs: loads, stage files, the daily run and backfills, view refresh."""

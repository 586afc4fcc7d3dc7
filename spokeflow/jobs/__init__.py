"""End-to-end jobs: daily loads, backfills, gated marts, log and database jobs."""

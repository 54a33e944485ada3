"""End-to-end, multi-stage pipeline jobs."""

"""Multi-stage jobs: the wide employee table, dashboard marts and the full refresh."""

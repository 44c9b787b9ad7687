"""Composed jobs: full builds, incremental refreshes and ready-to-run report jobs."""

"""Multi-step jobs that read directories and write tables. All are safe to rerun."""

"""Multi-step jobs that write tables: full metric runs, refreshes, lake maintenance."""

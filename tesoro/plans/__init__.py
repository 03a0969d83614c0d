"""Model builds that write tables, the incremental replay and the pipeline."""

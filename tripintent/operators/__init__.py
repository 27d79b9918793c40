"""Table-level steps of the pipeline; each takes and returns DataFrames."""

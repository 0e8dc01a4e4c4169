"""Table-level operators for loading, data layout, constraint enforcement, validation and profiling."""

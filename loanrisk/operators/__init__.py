"""DataFrame-to-DataFrame operators: preparation, profiling, models and metrics."""

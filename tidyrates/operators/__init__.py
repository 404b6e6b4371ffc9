"""DataFrame -> DataFrame operators for profiling, cleaning, statistics and reports."""

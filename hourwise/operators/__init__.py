"""Generic DataFrame operators: data tests, profiling, statistics, quality and monitoring."""

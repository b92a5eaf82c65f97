"""DataFrame -> DataFrame operators: preparation, mastering, quality, profiling, intervals."""

"""DataFrame -> DataFrame steps of the strategy."""

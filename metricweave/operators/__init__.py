"""DataFrame -> DataFrame operators of the two jobs."""

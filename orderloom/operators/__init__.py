"""DataFrame -> DataFrame operators of the replay engine."""

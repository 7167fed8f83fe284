"""DataFrame -> DataFrame operators of the order pipeline."""

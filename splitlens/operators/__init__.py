"""DataFrame -> DataFrame operators of the experiment analysis."""

"""DataFrame -> DataFrame operators: counting, ranking, joins, cells, call chains, offsets, sinks."""

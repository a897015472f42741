"""DataFrame -> DataFrame operators of change capture; none of them writes."""

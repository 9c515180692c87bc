"""Jobs that change a stored table, and the named queries built on the operators."""

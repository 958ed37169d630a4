"""DataFrame -> DataFrame operators.  They never trigger an action."""

"""DataFrame -> DataFrame operators. Column names are arguments; nothing here knows
the flight tables except where a docstring says so."""

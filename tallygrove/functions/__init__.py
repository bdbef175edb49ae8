"""Column expressions that use only built-in Spark functions. Invalid input yields null rather than an error."""

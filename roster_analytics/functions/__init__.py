"""Column expressions for data cleaning and quota rules, using only built-in Spark functions."""

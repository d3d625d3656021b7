"""Column expressions that use only built-in functions and never raise on invalid input."""

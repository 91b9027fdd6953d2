"""Column expressions. All use built-in Spark functions and are safe with ANSI mode on or off."""

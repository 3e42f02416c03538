"""Column expressions. All run in the JVM, propagate nulls and are safe under ANSI mode."""

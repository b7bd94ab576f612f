"""Column expressions that run in the JVM, never fail on malformed values and ignore the session time zone."""

"""Column expressions. They are all built-ins and run in the JVM."""

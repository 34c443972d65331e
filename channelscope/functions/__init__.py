"""Column expressions. Each helper takes column names and runs entirely in the JVM."""

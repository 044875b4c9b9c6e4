"""Column expressions for comment text and timestamps, evaluated inside the JVM."""

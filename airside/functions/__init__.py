"""Column expressions for text, numbers and dates. All of them run inside the JVM."""

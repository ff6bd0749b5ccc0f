"""Column expressions for dates, text, case numbers and statistics. All run inside the JVM."""

"""Column expressions for the record formats. All are built-ins that run inside the JVM."""

"""Column expressions for timestamps, money, lenient casts and keys. All run inside the JVM."""

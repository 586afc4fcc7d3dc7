"""Column expressions used across the library (all JVM-side built-ins)."""

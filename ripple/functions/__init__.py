"""Column expressions: JVM-style string rules and strict integer parsing."""

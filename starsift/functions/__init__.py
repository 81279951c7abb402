"""Column expressions: conversions, predicates, time and text helpers. All are evaluated in the JVM."""

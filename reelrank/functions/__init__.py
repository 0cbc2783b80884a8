"""Column expressions: text, tokens and vector arithmetic (all JVM-side)."""

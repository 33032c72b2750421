"""Column expressions: every function here takes and returns `Column`s and runs inside the JVM."""

"""Table-agnostic column expressions that run inside the JVM."""

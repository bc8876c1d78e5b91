"""Column expressions that stay inside the JVM (whole-stage codegen)."""

"""Column expressions shared by the jobs; all stay JVM-side (no Python UDFs)."""

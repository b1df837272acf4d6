"""Column expressions shared by operators; all run inside the JVM."""

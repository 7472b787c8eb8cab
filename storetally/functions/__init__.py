"""Column expressions shared by operators and jobs. All of them run inside the JVM."""

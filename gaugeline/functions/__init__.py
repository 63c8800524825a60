"""Column expressions shared by all operators. Everything here is evaluated inside the JVM."""

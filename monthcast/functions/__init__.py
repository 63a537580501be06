"""Column expressions. All use only built-in Spark functions and run inside the JVM."""

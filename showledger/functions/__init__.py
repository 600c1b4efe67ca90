"""Column expressions. All use Spark built-in functions only, so they run inside the JVM."""

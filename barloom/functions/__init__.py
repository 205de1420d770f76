"""Column expressions. They build no query plan of their own and are evaluated in the JVM."""

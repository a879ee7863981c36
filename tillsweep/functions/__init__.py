"""Column expressions for money, times, bank details and fixed-width text; all run in the JVM."""

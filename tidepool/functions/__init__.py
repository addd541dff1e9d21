"""Column expressions built from Spark's built-ins: money, dates, macros, synthetic values and UDFs."""

"""Column functions: standardization rules built from Spark's built-in expressions."""

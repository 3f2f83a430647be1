"""Column expressions. All use Spark's built-in functions and support code generation."""

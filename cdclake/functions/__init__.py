"""Column helpers. Every helper returns a built-in Spark expression, so plans
stay inside whole-stage code generation and no Python runs per row."""

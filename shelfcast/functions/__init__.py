"""Row-level rules as column expressions. They use built-in functions only, so they run in generated code."""

"""Configuration, construction and caching of feature tables at monthly and daily grain."""

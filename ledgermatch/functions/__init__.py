"""Column-level building blocks: value normalisation and match predicates."""

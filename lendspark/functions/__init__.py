"""Column-level business rules and helpers shared by the operators."""

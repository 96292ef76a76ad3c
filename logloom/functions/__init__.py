"""Column expressions: pure ``Column -> Column`` builders that stay inside
whole-stage code generation (no Python evaluation per row)."""

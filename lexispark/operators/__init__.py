"""Single-table and multi-table operators built from DataFrame expressions."""

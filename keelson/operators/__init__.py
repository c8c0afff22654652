"""Reusable DataFrame operators (ranking, quality rules, merges, marks, reconciliation)."""

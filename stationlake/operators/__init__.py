"""Reusable table operators: general relational operators, size-checked
broadcast joins, the exact spatial grid join and connected components."""

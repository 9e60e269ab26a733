"""Operators that clean, audit, summarise and revise a tidy table."""

"""Operators on the cell table: ``path``, ``sheet``, ``row_idx``, ``col_idx`` and ``text``."""

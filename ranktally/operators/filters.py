"""Row filters as an AND of comparisons.

Each clause compares a column with a literal value, a list of values or
another column.  As in a spreadsheet-style filter, missing values pass ``!=``
and ``not in``; every other comparison is false on a missing value.  Literals
are passed as bound values, never spliced into expression text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    "==": lambda a, b: a == b, "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
}


@dataclass(frozen=True)
class Clause:
    """``left op right``; ``right`` may be a value, a list, a column name
    (with ``right_is_column``), a column times a number plus a number, written
    ``{"column": name, "times": a, "plus": b}``, or any Column expression."""

    left: str
    op: str
    right: Any
    right_is_column: bool = False

    def column(self) -> Column:
        left = F.col(self.left)
        op = self.op.strip().lower()
        if op in ("in", "not in") or (isinstance(self.right, (list, tuple, set)) and op in ("==", "=", "!=", "<>")):
            values = list(self.right) if isinstance(self.right, (list, tuple, set)) else [self.right]
            test = left.isin(values)
            return F.coalesce(~test, F.lit(True)) if op in ("not in", "!=", "<>") else F.coalesce(test, F.lit(False))
        if op not in _OPS:
            raise ValueError(f"unknown comparison {self.op!r}")
        if isinstance(self.right, Column):
            right = self.right
        elif isinstance(self.right, dict):
            right = F.col(self.right["column"]) * F.lit(self.right.get("times", 1)) + F.lit(self.right.get("plus", 0))
        else:
            right = F.col(self.right) if self.right_is_column else F.lit(self.right)
        test = _OPS[op](left, right)
        if op in ("!=", "<>"):
            return F.coalesce(test, F.lit(True))
        return F.coalesce(test, F.lit(False))


def filter_clauses(df: DataFrame, clauses: Iterable[Clause | dict]) -> DataFrame:
    """Keep rows meeting every clause; an empty list keeps every row."""
    cond = F.lit(True)
    for c in clauses:
        if isinstance(c, dict):
            c = Clause(c["left"], c["op"], c["right"], c.get("right_type") == "column")
        cond = cond & c.column()
    return df.where(cond)

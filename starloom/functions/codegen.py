"""Helpers that keep whole-stage codegen methods small enough for efficient JIT compilation."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest


def prevent_inlining(value: Column) -> Column:
    """Return ``value`` unchanged, forcing Spark to evaluate it in a separate generated method.

    Spark inlines a stage's expressions into one method, except a projection's common
    subexpressions. The JVM recompiles a method whenever a rare branch is first taken, which happens
    often with dirty data, and never JIT-compiles very large methods. Use this for long conditionals
    over large tables.
    """
    return greatest(value, value)

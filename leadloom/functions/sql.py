"""Helpers for building large expressions with minimal Py4J overhead.

Every Column API operation is a call into the JVM. For the few deeply nested expressions in this package
that adds up to seconds, so they are either cached or written as SQL strings, which take a single call.
Row data is never interpolated into these strings.
"""

from collections.abc import Callable, Iterable
from functools import cache, wraps

from pyspark import SparkContext


def built_once(builder: Callable) -> Callable:
    """Memoize ``builder`` per Py4J gateway, since the columns it returns are only valid in their own JVM."""
    cached_builder = cache(lambda gateway, *args: builder(*args))
    return wraps(builder)(lambda *args: cached_builder(SparkContext._gateway, *args))


def literal(value: str | float) -> str:
    """Format a package constant as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def literals(values: Iterable[str | float]) -> str:
    """Format constants as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def long_array(numbers: Iterable[int]) -> str:
    """Build SQL for an ``array<bigint>`` constant that is a single plan node regardless of its length."""
    return f"from_json('{[int(number) for number in numbers]}', 'array<bigint>')"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas, so an
    expensive expression repeated there would be evaluated twice.
    """
    return f"transform(array({value}), {name} -> {body})[0]"

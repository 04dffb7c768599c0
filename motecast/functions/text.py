"""String expressions for substring matching and path parsing."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether ``text`` contains any of the literal, case-sensitive ``substrings``."""
    return functools.reduce(
        operator.or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def top_folder(path: Column) -> Column:
    """Return the path segment before the first slash, or an empty string if there is no slash."""
    return when(path.contains("/"), substring_index(path, "/", 1)).otherwise("")


def base_name(path: Column) -> Column:
    """Return the path segment after the last slash."""
    return substring_index(path, "/", -1)

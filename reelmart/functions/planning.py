"""SQL helpers that prevent the optimizer from duplicating expensive expressions."""

from collections.abc import Sequence


def evaluate_once(columns: Sequence[str]) -> str:
    """Build SQL that selects named expressions through a single-row generator.

    Predicate pushdown through an ordinary projection inlines the expressions into the filter, once per reference.
    A generator blocks that pushdown.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def let_binding_sql(name: str, value: str, expression: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"

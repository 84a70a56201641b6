"""Bind expensive expressions to names so that Spark evaluates them only once.

Catalyst inlines a column's definition into the filters and lambdas that reference it. That is
negligible for arithmetic, but would repeat a model fit per filter, or an array scan per element.
"""

from pyspark.sql import Column, DataFrame


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns like ``withColumns``, but prevent their expressions from being inlined.

    The columns pass through a single-row generator, which acts as an optimization barrier for
    Catalyst. Filters on other columns are still pushed down to the scan.
    """
    column_exprs = {
        name: value for name, value in columns.items() if isinstance(value, Column)
    }
    drop_cols = [name for name in df.columns if name.lower() in columns]
    if column_exprs:
        df = df.withColumns(
            {f"_new_{name}": value for name, value in column_exprs.items()}
        )
        columns |= {name: f"_new_{name}" for name in column_exprs}
        drop_cols += [columns[name] for name in column_exprs]
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    passthrough = f"* EXCEPT ({', '.join(drop_cols)})" if drop_cols else "*"
    return df.selectExpr(passthrough, f"inline(array(named_struct({fields})))")

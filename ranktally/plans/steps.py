"""Declarative step runner: a configured chain of named table steps over named tables.

A configuration is a plain dict (load it from YAML or JSON with any
library)::

    {"Tables": {"votes": <DataFrame or Parquet path>, ...},
     "Steps": [{"Step": "JoinAlbums", "type": "merge_fields", "input": "votes",
                "right_input": "albums", "output": "entries_full",
                "params": {"how": "left", "left_key": "entry"}, "save": True}, ...]}

The whole configuration is checked before any Spark job runs: unknown step
types, inputs never defined and missing required parameters are reported
together.  Each step is one DataFrame transformation; Spark plans and runs
them when an output is saved or the caller acts on a result.  Steps never
modify their inputs, so a table can feed several steps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_parts, parse_form_timestamp
from ..functions.hashing import fingerprint
from ..operators import tables as T
from ..operators import udf as U
from ..operators.filters import filter_clauses
from ..operators.ranking import add_rank
from ..sources.outputs import OutputStore


def _flatten(df, column_map, separator="|", keys=None):
    keys = keys if keys is not None else [c for c in df.columns if separator not in c and c not in column_map]
    return T.flatten_names(df, column_map, keys, separator)


def _rename(df, column_map=None, flatten_columns=False, dropcolumns=False, separator="|", keys=None):
    column_map = column_map or {}
    if flatten_columns:
        return _flatten(df, column_map, separator, keys)
    return T.rename_columns(df, column_map, drop_others=dropcolumns)


def _merge(df, right_df, left_key="Id", right_key=None, how="inner", left_fields=None, right_fields=None,
           prefix=None, null_keys_match=True):
    return T.merge(df, right_df, left_key, right_key, how, left_fields, right_fields, prefix, null_keys_match)


def _group(df, group_by, map, unstack=(), unstack_values=None, fillna=True, order_by=None, row_key=None, separator="|"):
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    unstack = [unstack] if isinstance(unstack, str) else list(unstack or ())
    return T.group_compute(df, keys, map, order_by, row_key, fillna, unstack, unstack_values, separator)


def _rank(df, rank_by, name=None, group_by=None, method="dense", ascending=False, tie_breakers=()):
    groups = [] if group_by is None else ([group_by] if isinstance(group_by, str) else list(group_by))
    return add_rank(df, rank_by, name, groups, method, ascending, tie_breakers)


def _reindex(df, columns=None, keys=(), fill_value=None):
    return T.select_columns(df, columns or [c for c in df.columns if c not in keys], keys, fill_value)


def _sort(df, sort_by, ascending=True, na_position="last", stable_keys=()):
    return T.sort_values(df, sort_by, ascending, na_position, stable_keys)


def _dedup(df, by=None, order_by=None):
    by = [by] if isinstance(by, str) else by
    return T.deduplicate(df, by, order_by)


def _filter(df, filter_map=()):
    return filter_clauses(df, filter_map)


def _dates(df, datecol, dayfirst=True):
    ts = parse_form_timestamp(datecol, day_first=dayfirst)
    out = df.withColumn("datetime", ts)
    return out.withColumns(date_parts(F.col("datetime")))


def _hash(df, columns):
    return df.withColumn("hash", fingerprint(columns))


def _stack(df, ids=(), values=None, name="column", value="value"):
    return T.stack_columns(df, ids, values, name, value)


def _table_fn(df, func_name, **kwargs):
    return U.apply_table_function(df, func_name, **kwargs)


def _row_fn(df, func_name, schema):
    return U.apply_row_function(df, func_name, schema)


def _column_fn(df, func_name, columns=None, reduce=False):
    return U.apply_column_function(df, func_name, columns, reduce)


def _flatten_nested(df, column, keep=()):
    return T.flatten_nested(df, column, keep)


def _passthrough(df):
    return df


# step type -> (function, required params, takes a right table, takes a table list)
STEP_TYPES = {
    "merge_fields": (_merge, ("left_key",), True, False),
    "group_compute": (_group, ("group_by", "map"), False, False),
    "rename_columns": (_rename, (), False, False),
    "reindex": (_reindex, (), False, False),
    "sort_values": (_sort, ("sort_by",), False, False),
    "group_rank": (_rank, ("rank_by",), False, False),
    "deduplicate": (_dedup, (), False, False),
    "filter": (_filter, ("filter_map",), False, False),
    "add_datetimes": (_dates, ("datecol",), False, False),
    "hash_columns": (_hash, ("columns",), False, False),
    "stack_rows": (_stack, (), False, False),
    "flatten_nested": (_flatten_nested, ("column",), False, False),
    "apply_func_on_df": (_table_fn, ("func_name",), False, False),
    "apply_func_on_axis": (_row_fn, ("func_name", "schema"), False, False),
    "apply_func_on_columns": (_column_fn, ("func_name",), False, False),
    "concat": (None, ("df_list",), False, True),
    "passthrough": (_passthrough, (), False, False),
}


class ConfigError(ValueError):
    pass


def validate(config: Mapping) -> None:
    """Report every problem in a configuration at once, before any Spark work."""
    problems = []
    tables = config.get("Tables")
    steps = config.get("Steps")
    if not isinstance(tables, Mapping):
        problems.append("'Tables' must map table names to DataFrames or paths")
        tables = {}
    if not isinstance(steps, list) or not steps:
        problems.append("'Steps' must be a non-empty list")
        steps = []
    known = set(tables)
    for i, step in enumerate(steps):
        label = step.get("Step", f"step {i + 1}")
        kind = step.get("type")
        if kind not in STEP_TYPES:
            problems.append(f"{label}: unknown type {kind!r}")
            continue
        _, required, needs_right, needs_list = STEP_TYPES[kind]
        params = step.get("params") or {}
        for key in ("input", "output"):
            if key not in step:
                problems.append(f"{label}: missing {key!r}")
        if step.get("input") not in known:
            problems.append(f"{label}: input {step.get('input')!r} is not defined before this step")
        if needs_right and step.get("right_input") not in known:
            problems.append(f"{label}: right_input {step.get('right_input')!r} is not defined before this step")
        for p in required:
            if p not in params:
                problems.append(f"{label}: missing parameter {p!r}")
        if needs_list:
            for name in params.get("df_list", []):
                if name not in known:
                    problems.append(f"{label}: table {name!r} in df_list is not defined before this step")
        if "output" in step:
            known.add(step["output"])
    if problems:
        raise ConfigError("; ".join(problems))


def run_steps(spark: SparkSession, config: Mapping, store: OutputStore | None = None) -> dict[str, DataFrame]:
    """Run a configuration; returns every named table (inputs and step outputs).

    Steps flagged ``save`` are written to ``store`` under their output name,
    each committed atomically, and empty results are not written.
    """
    validate(config)
    named: dict[str, DataFrame] = {}
    for name, source in config["Tables"].items():
        named[name] = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    for step in config["Steps"]:
        fn, _, needs_right, needs_list = STEP_TYPES[step["type"]]
        params = dict(step.get("params") or {})
        df = named[step["input"]]
        if needs_list:
            result = T.concat(df, *[named[n] for n in params["df_list"]])
        elif needs_right:
            result = fn(df, named[step["right_input"]], **params)
        else:
            result = fn(df, **params)
        named[step["output"]] = result
        if step.get("save"):
            if store is None:
                raise ConfigError(f"{step.get('Step')}: save requested but no output store given")
            store.write(step["output"], result)
    return named

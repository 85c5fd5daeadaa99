"""Convert records between nested, flat, relational and JSON representations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import json
from rosterline.model import RecordModel
from rosterline.schemas import quoted


def flatten(
    df: DataFrame,
    model: RecordModel,
    keep: Sequence[str] = (),
    within: str | None = None,
) -> DataFrame:
    """Select the ``keep`` columns and the model's flattened columns. A null struct yields nulls in all its leaves.

    Record fields are read from top-level columns, or from the struct column named by ``within``.
    """
    prefix = f"{within}." if within else ""
    flat_exprs = [
        f"{quoted(prefix + path)} AS {quoted(name)}"
        for name, path in model.columns.items()
    ]
    return df.selectExpr(*keep, *flat_exprs)


def select_table_columns(
    flat_df: DataFrame, model: RecordModel, *tables: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the columns of the given tables into a single DataFrame."""
    columns = {
        name: source for table in tables for name, source in model.tables[table].items()
    }
    return flat_df.selectExpr(
        *keep, *(f"{source} AS {quoted(name)}" for name, source in columns.items())
    )


def select_table_inputs(
    flat_df: DataFrame, model: RecordModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Select only what a load needs: the ``keep`` columns and each distinct source expression used by a table."""
    return flat_df.selectExpr(
        *keep,
        *(f"{source} AS {alias}" for source, alias in _source_aliases(model).items()),
    )


def split_inputs(
    inputs_df: DataFrame, model: RecordModel, keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Split :func:`select_table_inputs` output into the model's tables, each starting with the join ``keys``."""
    return {
        table: inputs_df.selectExpr(
            *keys, *(f"{alias} AS {quoted(name)}" for name, alias in columns.items())
        )
        for table, columns in get_input_column_mapping(model).items()
    }


def get_input_column_mapping(model: RecordModel) -> dict[str, dict[str, str]]:
    """Map each table's columns to their source columns in the output of :func:`select_table_inputs`."""
    aliases = _source_aliases(model)
    return {
        table: {name: aliases[source] for name, source in columns.items()}
        for table, columns in model.tables.items()
    }


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, tagging rows with ``table_name`` and filling missing columns with null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def to_envelopes(df: DataFrame, model: RecordModel) -> DataFrame:
    """Build one JSON ``body`` per ``batch_id``, with its ``records`` count and earliest ``fetched_at``.

    Records are ordered by ``pos`` and ``record_id``, and duplicate deliveries are removed. They are shuffled once as
    typed values and then serialized. Each document is a single value, so its batch must fit in one task.
    """
    delivery = F.struct(
        "pos", "record_id", F.struct(*model.schema.names).alias("record")
    )
    batches_df = df.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.collect_set(delivery).alias("deliveries"),
    )
    body = json.encode(
        F.struct(F.sort_array("deliveries").record.alias(model.records_key))
    )
    return batches_df.select(
        "batch_id",
        F.array_size("deliveries").alias("records"),
        "fetched_at",
        body.alias("body"),
    )


def _source_aliases(model: RecordModel) -> dict[str, str]:
    sources = dict.fromkeys(
        source for columns in model.tables.values() for source in columns.values()
    )
    return {source: f"_value_{index}" for index, source in enumerate(sources)}

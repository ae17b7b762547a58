"""Traverse declared foreign keys across tables. Self-references are supported; other cycles are not."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.values import comparable_sql
from cartload.operators.chains import propagate_levels_down, propagate_marks_up
from cartload.operators.frames import union_all
from cartload.schema import ColumnSpec, TableSpec
from cartload.session import run_concurrently
from cartload.sources.scratch import materialize
from cartload.sources.tables import Tables


def mark_orphans(tables: Tables, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
    """Add `removed_in` to every table: the depth at which a cascading delete of orphans removes a row, or null if kept.

    Rows with a missing parent have depth 1, their children depth 2, and so on. Tables are processed in
    topological order, so each is read once regardless of the cascade depth.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    marked_tables: dict[str, DataFrame] = {}

    def mark_table(spec: TableSpec) -> None:
        df = tables[spec.name].withColumn("removed_in", F.lit(None).cast("int"))
        for fk in spec.foreign_keys:
            parent_df = marked_tables.get(
                fk.parent, tables[spec.name].withColumn("removed_in", F.lit(None))
            )
            parent_df = parent_df.select(
                _comparable_key(specs_by_name[fk.parent]).alias("link"),
                F.expr("removed_in + 1 AS follows"),
            )
            cascade_depth = F.when(F.col("link").isNotNull(), F.col("follows")).when(
                F.col(fk.name).isNotNull(), 1
            )
            df = df.join(parent_df, _comparable_value(fk) == F.col("link"), "left")
            df = df.withColumn("removed_in", F.least("removed_in", cascade_depth)).drop(
                "link", "follows"
            )
        if self_reference := _find_self_reference(spec):
            levels = propagate_levels_down(
                _build_parent_links(
                    df, spec, self_reference, F.col("removed_in").alias("level")
                )
            )
            df = df.join(levels, _comparable_key(spec) == F.col("node")).withColumn(
                "removed_in", F.col("level")
            )
        marked_tables[spec.name] = materialize(
            df.selectExpr(*spec.column_names, "removed_in")
        )

    for level_specs in _iter_topological_levels(specs):
        run_concurrently(tables[specs[0].name].sparkSession, mark_table, level_specs)
    return marked_tables


def extract_referential_subset(
    tables: Tables, specs: Sequence[TableSpec], seed_table: str, seed_filter: Column
) -> dict[str, DataFrame]:
    """Return the `seed_table` rows matching `seed_filter`, their descendants, and all rows those transitively reference.

    Each child table is filtered on its first foreign key to a table already in the subset. Adding a row as a parent
    does not add its other children.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    sorted_specs = [
        spec for level_specs in _iter_topological_levels(specs) for spec in level_specs
    ]
    subset = {seed_table: materialize(tables[seed_table].filter(seed_filter))}
    traversed_fks: dict[str, ColumnSpec] = {}
    for spec in sorted_specs:
        fk = next((fk for fk in spec.foreign_keys if fk.parent in subset), None)
        if fk and spec.name != seed_table:
            parent_keys = subset[fk.parent].select(
                _comparable_key(specs_by_name[fk.parent])
            )
            subset[spec.name] = materialize(
                _semi_join(tables[spec.name], _comparable_value(fk), parent_keys)
            )
            traversed_fks[spec.name] = fk

    for spec in reversed(sorted_specs):
        required_keys = [
            subset[child.name].select(_comparable_value(fk).alias("wanted"))
            for child in specs
            for fk in child.foreign_keys
            if fk.parent == spec.name
            and child.name in subset
            and traversed_fks.get(child.name) != fk
        ]
        if required_keys:
            required_keys += (
                [subset[spec.name].select(_comparable_key(spec).alias("wanted"))]
                if spec.name in subset
                else []
            )
            subset[spec.name] = materialize(
                _with_ancestors(
                    tables[spec.name], spec, union_all(required_keys).distinct()
                )
            )
            traversed_fks.pop(spec.name, None)
    return {
        spec.name: subset.get(spec.name, tables[spec.name].limit(0)) for spec in specs
    }


def _with_ancestors(df: DataFrame, spec: TableSpec, keys_df: DataFrame) -> DataFrame:
    """Return the rows matching the `wanted` keys, plus their ancestors if the table is self-referencing."""
    if self_reference := _find_self_reference(spec):
        flagged_df = df.join(keys_df, _comparable_key(spec) == F.col("wanted"), "left")
        keys_df = propagate_marks_up(
            _build_parent_links(
                flagged_df,
                spec,
                self_reference,
                F.col("wanted").isNotNull().alias("marked"),
            )
        )
    return _semi_join(df, _comparable_key(spec), keys_df)


def _iter_topological_levels(specs: Sequence[TableSpec]) -> Iterator[list[TableSpec]]:
    """Yield table specs grouped by topological level, with each table after all of its parents."""
    sorter = TopologicalSorter(
        {s.name: {fk.parent for fk in s.foreign_keys} - {s.name} for s in specs}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [spec for spec in specs if spec.name in ready]
        sorter.done(*ready)


def _semi_join(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df.toDF("link"), join_key == F.col("link"), "left_semi")


def _build_parent_links(
    df: DataFrame, spec: TableSpec, self_reference: ColumnSpec, payload: Column
) -> DataFrame:
    return df.select(
        _comparable_key(spec).alias("node"),
        _comparable_value(self_reference).alias("parent"),
        payload,
    )


def _find_self_reference(spec: TableSpec) -> ColumnSpec | None:
    self_references = [fk for fk in spec.foreign_keys if fk.parent == spec.name]
    if len(self_references) > 1:
        raise ValueError(f"{spec.name} points to itself through more than one column")
    return self_references[0] if self_references else None


def _comparable_key(spec: TableSpec) -> Column:
    (column,) = spec.key_columns
    return _comparable_value(column)


def _comparable_value(column: ColumnSpec) -> Column:
    return F.expr(comparable_sql(column))

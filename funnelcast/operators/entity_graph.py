"""Generate lookup and aggregation features for a target table by traversing declared relationships.

Implements Kanter and Veeramachaneni, "Deep Feature Synthesis", DSAA 2015: one join per parent
edge and one aggregation per child edge, applied recursively up to a given depth.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, month, weekday, year
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from funnelcast.functions.calendar import local_date
from funnelcast.operators.frames import quoted
from funnelcast.operators.rollups import join_parent_columns, aggregate_children

DATE_PARTS = {"year": year, "month": month, "day": dayofmonth, "weekday": weekday}


@dataclass(frozen=True)
class Entity:
    """A table in the entity graph. The primary ``key`` is required only for a parent or the target.

    Feature types are inferred from the schema. List integer codes under ``categorical`` and epoch
    seconds under ``times`` so they are not treated as numeric. Nested and binary columns are skipped.
    """

    name: str
    table: DataFrame
    key: str | None = None
    categorical: tuple[str, ...] = ()
    times: tuple[str, ...] = ()

    def kinds(self, without: Sequence[str] = ()) -> dict[str, list[str]]:
        """Group the non-key columns not in ``without`` into ``numeric``, ``categorical`` and ``times``."""
        cols_by_type = {"numeric": [], "categorical": [], "times": []}
        for field in self.table.schema:
            if field.name == self.key or field.name in without:
                continue
            if field.name in self.categorical or isinstance(
                field.dataType, StringType | BooleanType
            ):
                cols_by_type["categorical"].append(field.name)
            elif field.name in self.times or isinstance(
                field.dataType, DateType | TimestampType | TimestampNTZType
            ):
                cols_by_type["times"].append(field.name)
            elif isinstance(field.dataType, NumericType):
                cols_by_type["numeric"].append(field.name)
        return cols_by_type


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``child`` to ``parent``. ``role`` disambiguates edges between the same tables."""

    parent: str
    child: str
    foreign_key: str
    role: str = ""

    def label(self, entity_name: str) -> str:
        """Return the name prefix for features derived from ``entity_name`` through this relationship."""
        return f"{self.role}_{entity_name}" if self.role else entity_name


class EntityGraph:
    """Tables and the one-to-many relationships between them. Dates are computed in the time zone ``zone``."""

    def __init__(
        self,
        entities: Sequence[Entity],
        relationships: Sequence[Relationship],
        zone: str = "UTC",
    ):
        self.entities = {entity.name: entity for entity in entities}
        self.relationships = tuple(relationships)
        self.zone = zone
        for edge in relationships:
            if edge.parent not in self.entities or edge.child not in self.entities:
                raise ValueError(f"{edge} names a table that is not declared")
            if self.entities[edge.parent].key is None:
                raise ValueError(f"{edge.parent} is a parent and needs a key")
            child = self.entities[edge.child]
            self.entities[edge.child] = replace(
                child, categorical=(*child.categorical, edge.foreign_key)
            )
        if len({(edge.parent, edge.child, edge.role) for edge in relationships}) < len(
            relationships
        ):
            raise ValueError(
                "relationships between the same two tables need different roles"
            )

    def features(self, target: str, depth: int = 2) -> DataFrame:
        """Return the rows of ``target`` with all features built from at most ``depth`` stacked operations.

        An operation is a lookup, an aggregation or a date part extraction. Traversal never
        backtracks along the edge it just followed.
        """
        return self._expand(target, depth, came_by=None).table

    def _expand(self, name: str, depth: int, came_by: Relationship | None) -> Entity:
        entity = self.entities[name]
        if depth == 0:
            return entity
        entity = self._with_date_parts(entity)
        edges = [edge for edge in self.relationships if edge != came_by]
        for edge in (edge for edge in edges if edge.child == name):
            entity = _with_parent_features(
                entity, self._expand(edge.parent, depth - 1, edge), edge
            )
        for edge in (edge for edge in edges if edge.parent == name):
            child = self._expand(edge.child, depth - 1, edge)
            entity = _with_child_aggregates(
                entity, child, edge.foreign_key, edge.label(edge.child)
            )
            if depth > 1:
                entity = self._with_grandchildren(entity, edge)
        return entity

    def _with_date_parts(self, entity: Entity) -> Entity:
        date_parts = {}
        for column in entity.kinds()["times"]:
            time_col = col(quoted(column))
            dtype = entity.table.schema[column].dataType
            if isinstance(dtype, DateType | TimestampNTZType):
                date_col = time_col.cast("date")
            else:
                date_col = local_date(time_col.cast("bigint"), self.zone)
            date_parts |= {
                f"{part}_{column}": extract(date_col)
                for part, extract in DATE_PARTS.items()
            }
        return replace(
            entity,
            table=entity.table.withColumns(date_parts),
            categorical=(*entity.categorical, *date_parts),
        )

    def _with_grandchildren(self, entity: Entity, edge: Relationship) -> Entity:
        """Aggregate grandchild rows directly, since the overall mean differs from a mean of means."""
        child = self.entities[edge.child]
        for grandchild_edge in self.relationships:
            if grandchild_edge.parent != edge.child or grandchild_edge == edge:
                continue
            grandchild = self.entities[grandchild_edge.child]
            key_lookup_df = child.table.select(
                child.key, col(edge.foreign_key).alias("key")
            )
            joined_df = join_parent_columns(
                grandchild.table,
                grandchild_edge.foreign_key,
                key_lookup_df,
                child.key,
                "_owner",
            )
            prefix = f"{edge.label(edge.child)}_all_{grandchild_edge.label(grandchild_edge.child)}"
            entity = _with_child_aggregates(
                entity, replace(grandchild, table=joined_df), "_owner_key", prefix
            )
        return entity


def _with_parent_features(entity: Entity, parent: Entity, edge: Relationship) -> Entity:
    prefix = edge.label(edge.parent)
    cols_by_type = parent.kinds()
    return replace(
        entity,
        table=join_parent_columns(
            entity.table, edge.foreign_key, parent.table, parent.key, prefix
        ),
        categorical=(
            *entity.categorical,
            *(f"{prefix}_{column}" for column in cols_by_type["categorical"]),
        ),
        times=(
            *entity.times,
            *(f"{prefix}_{column}" for column in cols_by_type["times"]),
        ),
    )


def _with_child_aggregates(
    entity: Entity, child: Entity, foreign_key: str, prefix: str
) -> Entity:
    cols_by_type = child.kinds(without=[foreign_key])
    return replace(
        entity,
        table=aggregate_children(
            entity.table, entity.key, child.table, foreign_key, prefix, **cols_by_type
        ),
        categorical=(
            *entity.categorical,
            *(f"mode_{prefix}_{column}" for column in cols_by_type["categorical"]),
        ),
        times=(
            *entity.times,
            *(
                f"{stat}_{prefix}_{column}"
                for column in cols_by_type["times"]
                for stat in ("min", "max")
            ),
        ),
    )

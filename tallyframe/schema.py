"""The ten output entities: schemas, keys, required columns and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F, types as T


@dataclass(frozen=True)
class Entity:
    name: str
    schema: T.StructType
    key: str | None
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f for f in self.schema.fieldNames() if f not in self.optional)


def _s(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


STR, BOOL, LONG, DBL, TS = T.StringType(), T.BooleanType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

ELECTION = Entity("election", _s(("eid", STR), ("is_individual", BOOL), ("start_date", TS)), "eid")
GEOGRAPHICAL_UNIT = Entity(
    "geographical_unit", _s(("gid", STR), ("name", STR), ("level_info", STR)), "gid", optional=("name", "level_info")
)
DISTRICT_HIERARCHY = Entity("district_hierarchy", _s(("parent__gid", STR), ("child__gid", STR)), None)
ELECTION_PRECINCT = Entity(
    "election_precinct",
    _s(
        ("pid", STR),
        ("name", STR),
        ("geo_info", STR),
        ("eligible_voters", DBL),
        ("external_votes", BOOL),
        ("geo_parent__gid", STR),
        ("election__eid", STR),
    ),
    "pid",
    optional=("eligible_voters",),
)
VOTE_RECORD = Entity(
    "vote_record", _s(("vid", STR), ("vote_count", LONG), ("org__nid", STR), ("precinct__pid", STR)), "vid"
)
NOMINATING_ORGANIZATION = Entity("nominating_organization", _s(("nid", STR)), "nid")
PARTY = Entity("party", _s(("pid", STR)), "pid")
AFFILIATION = Entity("affiliation", _s(("party__pid", STR), ("org__nid", STR)), None)
RUN = Entity("run", _s(("vote__vid", STR), ("candidate__cid", STR)), None)
CANDIDATE = Entity("candidate", _s(("cid", STR)), "cid")

ENTITIES = (
    ELECTION,
    GEOGRAPHICAL_UNIT,
    DISTRICT_HIERARCHY,
    ELECTION_PRECINCT,
    VOTE_RECORD,
    NOMINATING_ORGANIZATION,
    PARTY,
    AFFILIATION,
    RUN,
    CANDIDATE,
)

# (child table, child column, parent table, parent key)
FOREIGN_KEYS = (
    ("election_precinct", "geo_parent__gid", "geographical_unit", "gid"),
    ("district_hierarchy", "parent__gid", "geographical_unit", "gid"),
    ("district_hierarchy", "child__gid", "geographical_unit", "gid"),
    ("election_precinct", "election__eid", "election", "eid"),
    ("vote_record", "org__nid", "nominating_organization", "nid"),
    ("vote_record", "precinct__pid", "election_precinct", "pid"),
    ("affiliation", "party__pid", "party", "pid"),
    ("affiliation", "org__nid", "nominating_organization", "nid"),
    ("run", "vote__vid", "vote_record", "vid"),
    ("run", "candidate__cid", "candidate", "cid"),
)


def conform_to_entity(df: DataFrame, entity: Entity, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename to the entity's column names and keep only its columns, cast to their types."""
    if renames:
        df = df.withColumnsRenamed(renames)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in entity.schema.fields])

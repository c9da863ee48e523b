"""Entity specifications: raw schema, key, required columns and quality rules.

An entity is described once here; curation, de-duplication, quality checks and
the streaming job all read the same spec, so the three entities are handled by
one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """One data-quality rule: ``kind`` is is_complete, is_unique or completeness."""

    kind: str
    column: str
    threshold: float = 1.0


@dataclass(frozen=True)
class Entity:
    """How one landed entity is typed, cleaned, de-duplicated and checked.

    ``raw_schema`` is the landed layout (without run_id and landed_at), in the
    column order of the curated table.  ``required`` columns must be non-null
    after typing.  Among rows sharing ``key`` within a run, the newest
    ``published_at`` wins and ``tiebreak`` columns decide ties, each compared
    descending with nulls last.  ``derived`` names columns added by typing.
    """

    name: str
    table: str
    key: str
    raw_schema: T.StructType
    required: tuple[str, ...]
    tiebreak: tuple[str, ...]
    rules: tuple[Rule, ...]
    derived: tuple[str, ...] = ()

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]

    @property
    def curated_columns(self) -> list[str]:
        return ["run_id", *self.raw_columns, *self.derived]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, {"STRING": T.StringType(), "BIGINT": T.LongType()}[kind]))
    return T.StructType(fields)


CHANNEL = Entity(
    name="channel",
    table="raw_channels",
    key="channel_id",
    raw_schema=_schema(
        "channel_id STRING, channel_name STRING, published_at STRING, "
        "subscriber_count BIGINT, total_views BIGINT, video_count BIGINT"),
    required=("channel_id",),
    tiebreak=("channel_name", "subscriber_count", "total_views", "video_count"),
    rules=(Rule("is_complete", "channel_id"), Rule("is_unique", "channel_id"),
           Rule("completeness", "published_at", 0.9)),
)

VIDEO = Entity(
    name="video",
    table="raw_videos",
    key="video_id",
    raw_schema=_schema(
        "video_id STRING, title STRING, published_at STRING, view_count BIGINT, "
        "like_count BIGINT, comment_count BIGINT, duration STRING, tags STRING, channel_id STRING"),
    required=("video_id", "published_at"),
    tiebreak=("title", "view_count", "like_count", "comment_count", "duration", "tags", "channel_id"),
    rules=(Rule("is_complete", "video_id"), Rule("is_unique", "video_id"),
           Rule("completeness", "total_seconds", 0.9), Rule("completeness", "published_at", 0.9)),
    derived=("total_seconds",),
)

COMMENT = Entity(
    name="comment",
    table="raw_comments",
    key="comment_id",
    raw_schema=_schema(
        "video_id STRING, comment_id STRING, author_display_name STRING, published_at STRING, "
        "text_display STRING, like_count BIGINT"),
    required=("comment_id", "published_at"),
    tiebreak=("video_id", "author_display_name", "text_display", "like_count"),
    rules=(Rule("is_complete", "comment_id"), Rule("is_unique", "comment_id"),
           Rule("completeness", "published_at", 0.9)),
)

ENTITIES = {e.name: e for e in (CHANNEL, VIDEO, COMMENT)}

# Landed files carry the run and landing time next to the entity columns.
LANDING_COLUMNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def landed_schema(entity: Entity) -> T.StructType:
    """Schema of a landed JSON Lines file of ``entity``."""
    return T.StructType(entity.raw_schema.fields + LANDING_COLUMNS.fields)

"""Workbook layout and validation rules for the 14 entities in a club's season.

This registry drives cleaning, validation, CSV import and export, and the warehouse.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

# Key columns for one revision of a club's workbook. Ids are scoped to a workbook.
WORKBOOK_KEY = ("club_id", "revision")

LANES_PER_RACE = 8

# Swimmer id shared by all unregistered guests.
GUEST_ID = "swmr00"

# Allowed values for categorical fields.
GENDERS = ("M", "F")
STROKES = ("freestyle", "breaststroke", "butterfly", "backstroke", "medley")
EVENT_FORMS = ("individual", "medley")
OFFICIAL_STATUSES = ("ACTIVE", "INACTIVE")


class FieldKind(StrEnum):
    """The data type that a field's raw text is parsed as."""

    TEXT = "text"
    DATE = "date"
    TIME = "time"
    INTEGER = "integer"
    FLOAT = "float"
    TYPED_ID = "typed_id"


NUMERIC_KINDS = (FieldKind.INTEGER, FieldKind.FLOAT)


@dataclass(frozen=True)
class Field:
    """A field and its constraints. Bounds are inclusive; ``parent`` is the foreign key target."""

    name: str
    kind: FieldKind = FieldKind.TEXT
    required: bool = True
    allowed: tuple[str, ...] = ()
    low: int | None = None
    high: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class UniqueConstraint:
    """A named uniqueness constraint on one or more fields."""

    name: str
    fields: tuple[str, ...]


@dataclass(frozen=True)
class Entity:
    """A record schema. Fields map to the leading columns of the sheet, key fields first."""

    name: str
    sheet: str
    fields: tuple[Field, ...]
    first_row: int = 2
    key_width: int = 1
    unique: tuple[UniqueConstraint, ...] = ()

    @property
    def field_names(self) -> tuple[str, ...]:
        """The names of all fields, in sheet order."""
        return tuple(field.name for field in self.fields)

    @property
    def key(self) -> tuple[str, ...]:
        """The names of the primary key fields."""
        return self.field_names[: self.key_width]

    @property
    def parents(self) -> set[str]:
        """The names of the entities referenced by this entity's foreign keys."""
        return {field.parent for field in self.fields if field.parent}

    def position(self, field_name: str) -> int:
        """Return the zero-based index of a field in a record."""
        return self.field_names.index(field_name)


def _index_by_name(*entities: Entity) -> Mapping[str, Entity]:
    return {entity.name: entity for entity in entities}


_LANE_NUMBER = Field("lane_number", FieldKind.INTEGER, low=1, high=LANES_PER_RACE)

# Layout of the club workbook template, in dependency order. Sheet names must match exactly.
ENTITIES = _index_by_name(
    Entity(
        "officials",
        sheet="Official_done",
        first_row=3,
        fields=(
            Field("official_id"),
            Field("first_name"),
            Field("last_name"),
            Field("employee_start_date", FieldKind.DATE),
            Field("active_status", allowed=OFFICIAL_STATUSES),
        ),
    ),
    Entity(
        "coaches",
        sheet="Coach_done",
        fields=(
            Field("coach_id"),
            Field("first_name"),
            Field("last_name"),
            Field("employee_start_date", FieldKind.DATE),
        ),
    ),
    Entity(
        "role_types",
        sheet="RoleType_done",
        fields=(
            Field("role_type_id"),
            Field("role_title"),
            Field("role_description", required=False),
            Field("number_required", FieldKind.INTEGER, low=1),
        ),
    ),
    Entity(
        "meets",
        sheet="RacemeetInstance_Done",
        fields=(
            Field("meet_id"),
            Field("week_of_competition", FieldKind.INTEGER, low=1, high=52),
            Field("meet_date", FieldKind.DATE),
            Field("start_time", FieldKind.TIME),
        ),
    ),
    Entity(
        "event_types",
        sheet="EventType_done",
        fields=(
            Field("event_type_id"),
            Field("event_description"),
            Field("stroke_type", allowed=STROKES),
            Field("distance_per_leg", FieldKind.INTEGER, low=1),
            Field("number_of_legs", FieldKind.INTEGER, low=1),
            Field("individual_or_medley", allowed=EVENT_FORMS),
        ),
    ),
    Entity(
        "lane_types",
        sheet="LaneType_done",
        fields=(Field("lane_type_id"), _LANE_NUMBER),
        unique=(UniqueConstraint("lane_number", ("lane_number",)),),
    ),
    Entity(
        "result_types",
        sheet="ResultType_done",
        fields=(
            Field("result_type_id"),
            Field("position_result"),
            Field("points", FieldKind.INTEGER, low=0),
        ),
    ),
    Entity(
        "divisions",
        sheet="Division_done",
        fields=(
            Field("division_id"),
            Field("age", FieldKind.INTEGER, low=5, high=20),
            Field("gender", allowed=GENDERS),
            Field("coach_id", parent="coaches"),
        ),
    ),
    Entity(
        "swimmers",
        sheet="Swimmer_done",
        fields=(
            Field("swimmer_id"),
            Field("first_name"),
            Field("last_name"),
            Field("dob", FieldKind.DATE),
            Field("age", FieldKind.INTEGER, low=5, high=20),
            Field("gender", allowed=GENDERS),
            Field("division_id", parent="divisions"),
        ),
    ),
    Entity(
        "meet_events",
        sheet="RacemeetEventInstance_done",
        fields=(
            Field("meet_event_id"),
            Field("start_time", FieldKind.TIME),
            Field("meet_id", parent="meets"),
            Field("event_type_id", parent="event_types"),
        ),
    ),
    Entity(
        "races",
        sheet="RaceInstance_done",
        fields=(
            Field("race_id"),
            Field("start_time", FieldKind.TIME),
            Field("pool_location"),
            Field("division_id", parent="divisions"),
            Field("meet_event_id", parent="meet_events"),
        ),
    ),
    Entity(
        "race_lanes",
        sheet="RaceLaneInstance",
        first_row=4,
        fields=(
            Field("race_lane_id"),
            Field("time_taken", FieldKind.FLOAT, required=False),
            Field("race_id", parent="races"),
            Field("lane_type_id", parent="lane_types"),
            Field("swimmer_id", required=False, parent="swimmers"),
            Field("result_type_id", required=False, parent="result_types"),
        ),
        unique=(
            UniqueConstraint("race_lane", ("race_id", "lane_type_id")),
            UniqueConstraint("race_swimmer", ("race_id", "swimmer_id")),
        ),
    ),
    Entity(
        "official_roles",
        sheet="OfficialRacemeetRoleInstance_do",
        key_width=2,
        fields=(
            Field("official_id", parent="officials"),
            Field("meet_id", parent="meets"),
            Field("role_type_id", parent="role_types"),
        ),
    ),
    Entity(
        "nominations",
        sheet="NominationInstance",
        fields=(
            Field("nomination_id"),
            Field("date_nominated", FieldKind.DATE),
            Field("meet_event_id", parent="meet_events"),
            Field("swimmer_id", FieldKind.TYPED_ID, parent="swimmers"),
        ),
        unique=(UniqueConstraint("swimmer_event", ("swimmer_id", "meet_event_id")),),
    ),
)

ALL_ENTITIES = tuple(ENTITIES.values())

# Lane records entered poolside use lane_number in place of the workbook's lane_type_id.
POOLSIDE_LANES = replace(
    ENTITIES["race_lanes"],
    fields=tuple(
        _LANE_NUMBER if field.name == "lane_type_id" else field
        for field in ENTITIES["race_lanes"].fields
    ),
    unique=(
        UniqueConstraint("race_lane", ("race_id", "lane_number")),
        UniqueConstraint("race_swimmer", ("race_id", "swimmer_id")),
    ),
)


def group_by_dependency_level(
    entities: Iterable[Entity] = ALL_ENTITIES,
) -> list[list[Entity]]:
    """Group entities into levels that reference only earlier levels. Parents must come first."""
    depths: dict[str, int] = {}
    levels: dict[int, list[Entity]] = {}
    for entity in entities:
        depths[entity.name] = max(
            (depths[parent] + 1 for parent in entity.parents), default=0
        )
        levels.setdefault(depths[entity.name], []).append(entity)
    return [levels[level] for level in sorted(levels)]

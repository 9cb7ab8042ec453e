"""Tests for the entity registry and its constraints."""

from collections import Counter

from tumbleturn.entities import ALL_ENTITIES, ENTITIES, group_by_dependency_level
from tumbleturn.operators.constraints import Rule, get_value_rules


def test_registry_contains_all_fields_and_rules():
    fields = [field for entity in ALL_ENTITIES for field in entity.fields]
    rule_counts = Counter(rule for field in fields for rule in get_value_rules(field))
    num_single_column_keys = sum(entity.key_width == 1 for entity in ALL_ENTITIES)

    assert (len(ALL_ENTITIES), len(fields)) == (14, 61)
    assert rule_counts[Rule.NOT_NULL] - num_single_column_keys == 44
    assert (rule_counts[Rule.ENUM], rule_counts[Rule.RANGE]) == (5, 8)
    assert sum(len(entity.unique) for entity in ALL_ENTITIES) == 4
    assert sum(field.parent is not None for field in fields) == 15


def test_foreign_key_name_matches_parent_primary_key():
    for entity in ALL_ENTITIES:
        for field in entity.fields:
            assert field.parent is None or ENTITIES[field.parent].key == (field.name,)


def test_parents_are_loaded_before_their_children():
    loaded = set()
    for level in group_by_dependency_level():
        assert all(entity.parents <= loaded for entity in level)
        loaded |= {entity.name for entity in level}
    assert loaded == set(ENTITIES)

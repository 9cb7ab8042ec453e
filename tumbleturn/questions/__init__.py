"""Small queries that each answer a common league office question."""

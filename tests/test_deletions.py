"""Deletion orders: effects against reference SQL, the written tables, and chains of refusals."""

import pytest

from marketlens.operators.deletions import deletion_effects
from marketlens.sources.schemas import DELETE_ORDERS, PROFESSIONALS, USERS
from marketlens.sources.tables import load_tables


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)


@pytest.mark.parametrize("length", [1, 2, 6])
def test_a_refusal_passes_along_a_chain_of_links(spark, tiny, length):
    """Made-up accounts 0, 1, ..., each linked to the profile of the next; all but account 0 are ordered away."""
    users = [{"id": n, "professional_id": 100 + n + 1} for n in range(length + 1)]
    owners = [{"id": 100 + n, "user_id": n} for n in range(length + 1)]
    free = [{"id": 50, "professional_id": 150}, {"id": 51}]
    t = load_tables(spark, tiny).replace(
        users=_frame(spark, USERS, users + free),
        professionals=_frame(spark, PROFESSIONALS, [*owners, {"id": 150, "user_id": 50}, {"id": 151, "user_id": 99}]))
    orders = [{"id": n, "user_id": n} for n in [*range(1, length + 1), 50, 50, 777]]
    orders += [{"id": 900, "professional_id": 101}, {"id": 901, "professional_id": 151}]
    effects, refused = deletion_effects(t, _frame(spark, DELETE_ORDERS, orders))
    found = effects.where("table_name IN ('users', 'professionals')").collect()
    assert {(r.table_name, r.id) for r in found} == {("users", 50), ("professionals", 150), ("professionals", 151)}
    assert {r.id for r in refused.collect()} == {*range(1, length + 1), 900}

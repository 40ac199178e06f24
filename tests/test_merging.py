"""Merging duplicate accounts: moves against reference SQL, and the snapshot that the job publishes."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators.merging import  duplicate_accounts, merge_accounts
from tests.conftest import snapshot
from tests.test_edge_cases import bundle, user


def test_a_merged_account_takes_over_profile_block_favorites_and_primary_address(spark):
    """Made-up accounts: 1 to 3 are one person, 4 and 5 own a profile each, 6 and 7 have no email."""
    t = bundle(spark, users=[user(1, email="ana@x.org"), user(2, email=" ANA@x.org", is_blocked=True), user(3, email="Ana@X.org "),
                             user(4, email="two@x.org"), user(5, email="TWO@x.org"), user(6, email=" "), user(7, email="")],
               professionals=[{"id": 70, "user_id": 3}, {"id": 71, "user_id": 4}, {"id": 72, "user_id": 5}],
               favorites=[{"id": 1, "user_id": 2, "professional_id": 71}, {"id": 2, "user_id": 1, "professional_id": 71}],
               addresses=[{"id": 1, "user_id": 3, "is_primary": True}, {"id": 2, "user_id": 1, "is_primary": True}])
    members, refused = duplicate_accounts(t)
    assert [(r.kept, r.accounts, r.profiles) for r in refused.collect()] == [(4, 2, 2)]
    moves, changes = merge_accounts(t, members)
    assert {tuple(r) for r in moves.collect()} == {
        ("users", 2, "id", 1), ("users", 3, "id", 1), ("users", 1, "professional_id", 70), ("professionals", 70, "user_id", 1),
        ("favorites", 2, "id", 1), ("favorites", 1, "user_id", 1), ("addresses", 1, "user_id", 1)}
    (kept,) = changes["users"].where(F.col("_change") == "changed").collect()
    assert (kept.id, kept.professional_id, kept.is_professional, kept.is_blocked) == (1, 70, True, True)
    assert {(r.id, r.user_id, r.is_primary) for r in changes["addresses"].collect()} == {(1, 1, True), (2, 1, False)}

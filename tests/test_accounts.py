"""Sign-in matching and profile resolution on attempts built here."""

from __future__ import annotations

from casebook.operators import accounts


def registry(spark):
    # Made-up accounts and credentials, only for these tests.
    return {
        "app_user": spark.createDataFrame(
            [(1, "ann", "h1", None), (2, "Ann", "h1", None), (3, "bob", None, None), (4, "ann", "h1", None), (5, "eve", "h5", None)],
            "id bigint, username string, passw_hash string, user_photo binary",
        ),
        "user_roles": spark.createDataFrame([(1, 1, 2), (2, 4, 1), (3, 4, 2)], "id bigint, user_id bigint, role_id bigint"),
        "agent_info": spark.createDataFrame(
            [(10, 4, "B", False), (11, 4, "C", True)], "id bigint, user_id bigint, nickname string, is_alive boolean"
        ),
        "alien_info": spark.createDataFrame([(20, 1), (21, 1)], "id bigint, user_id bigint"),
    }


def attempts(spark):
    return spark.createDataFrame(
        [(100, "ann", "h1"), (101, "ANN", "h1"), (102, "bob", None), (103, "eve", "h5"), (104, "ann", "wrong")],
        "attempt_id bigint, username string, passw_hash string",
    )


def test_exact_name_and_hash_match_every_account(spark):
    got = sorted((r.attempt_id, r.user_id) for r in accounts.match_credentials(registry(spark), attempts(spark)).collect())
    assert got == [(100, 1), (100, 4), (103, 5)]
    assert "passw_hash" not in accounts.match_credentials(registry(spark), attempts(spark)).columns


def test_profiles_resolve_to_the_lowest_matching_account(spark):
    got = {r.attempt_id: (r.user_id, r.outcome, r.profile_id) for r in accounts.resolve_profiles(registry(spark), attempts(spark)).collect()}
    assert got[100] == (1, "alien", 20)
    assert got[101] == (None, "no match", None)
    assert got[102] == (None, "no match", None)
    assert got[103] == (5, "no role", None)
    assert got[104] == (None, "no match", None)

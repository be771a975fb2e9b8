"""Account, post, follow-graph, log and geo-check jobs against their reference SQL."""

import pytest

from hitlens.plans import geo, geo_sql, logs, logs_sql, social, social_sql

from .compare import assert_same, duck

CASES = [
    (social.weak_passwords, social_sql.WEAK_PASSWORDS_SQL),
    (social.reverse_edges, social_sql.REVERSE_EDGES_SQL),
    (social.distinct_follows, social_sql.DISTINCT_FOLLOWS_SQL),
    (social.follower_counts, social_sql.FOLLOWER_COUNTS_SQL),
    (social.following_counts, social_sql.FOLLOWING_COUNTS_SQL),
    (social.mutual_follows, social_sql.MUTUAL_FOLLOWS_SQL),
    (social.list_relations, social_sql.LIST_RELATIONS_SQL),
    (social.lookup_users, social_sql.LOOKUP_USERS_SQL),
    (social.tag_keyword_authors, social_sql.TAG_KEYWORD_AUTHORS_SQL),
    (social.count_keyword_posts, social_sql.COUNT_KEYWORD_POSTS_SQL),
    (social.user_timelines, social_sql.USER_TIMELINES_SQL),
    (social.home_timelines, social_sql.HOME_TIMELINES_SQL),
    (social.follow_suggestions, social_sql.FOLLOW_SUGGESTIONS_SQL),
    (social.list_users, social_sql.LIST_USERS_SQL),
    (social.stale_post_counts, social_sql.STALE_POST_COUNTS_SQL),
    (social.apply_post_increments, social_sql.APPLY_POST_INCREMENTS_SQL),
    (social.daily_post_volume, social_sql.DAILY_POST_VOLUME_SQL),
    (social.user_profile_summary, social_sql.USER_PROFILE_SUMMARY_SQL),
    (social.follow_graph_components, social_sql.FOLLOW_GRAPH_COMPONENTS_SQL),
    (social.upsert_users, social_sql.UPSERT_USERS_SQL),
    (social.delete_users, social_sql.DELETE_USERS_SQL),
    (social.latest_user_update, social_sql.LATEST_USER_UPDATE_SQL),
    (social.first_user_update, social_sql.FIRST_USER_UPDATE_SQL),
    (social.scan_user_range, social_sql.SCAN_USER_RANGE_SQL),
    (logs.parse_activity_log, logs_sql.PARSE_ACTIVITY_LOG_SQL),
    (logs.time_spent, logs_sql.TIME_SPENT_SQL),
    (logs.time_spent_daily, logs_sql.TIME_SPENT_DAILY_SQL),
    (logs.time_spent_tsv, logs_sql.TIME_SPENT_TSV_SQL),
    (geo.ip_block_conflicts, geo_sql.IP_BLOCK_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, tables_dirs, job, reference):
    for tables_dir in tables_dirs:
        assert_same(job(spark, tables_dir), duck(tables_dir), reference, f"{job.__name__} @ {tables_dir}")

"""Change-log replays against a direct, sequential Python replay."""

from hitlens.plans import social

FIELDS = ["name", "email", "password"]


def _log(spark, tables_dir):
    from hitlens.sources.tables import read_table
    rows = {r.seq: r for r in read_table(spark, tables_dir, "user_updates").collect()}
    return [rows[s] for s in sorted(rows)]


def replay_retractions(log):
    stacks = {}
    for r in log:
        if r.action == "put":
            for f in FIELDS:
                if getattr(r, f) is not None:
                    stacks.setdefault((r.user_id, f), []).append(getattr(r, f))
        elif r.action == "retract" and r.field in FIELDS:
            st = stacks.setdefault((r.user_id, r.field), [])
            if st:
                st.pop()
    return sorted((u, f, st[-1] if st else None) for (u, f), st in stacks.items())


def replay_all(users, log):
    state = {}
    for u in users:
        state[u.user_id] = {"versions": {f: ([getattr(u, f)] if getattr(u, f) is not None else []) for f in FIELDS},
                            "post_count": u.post_count, "tagged": u.tagged}
    for r in log:
        if r.action == "put":
            if r.user_id not in state:
                state[r.user_id] = {"versions": {f: [] for f in FIELDS}, "post_count": None, "tagged": None}
            for f in FIELDS:
                if getattr(r, f) is not None:
                    state[r.user_id]["versions"][f].append(getattr(r, f))
        elif r.action == "delete":
            state.pop(r.user_id, None)
        elif r.action == "retract" and r.user_id in state and r.field in FIELDS:
            vs = state[r.user_id]["versions"][r.field]
            if vs:
                vs.pop()
    return sorted((uid, *[(s["versions"][f][-1] if s["versions"][f] else None) for f in FIELDS],
                   s["post_count"], s["tagged"]) for uid, s in state.items())


def test_retract_user_fields(spark, tables_dirs):
    for tables_dir in tables_dirs:
        got = sorted(tuple(r) for r in social.retract_user_fields(spark, tables_dir).collect())
        assert got == replay_retractions(_log(spark, tables_dir))


def test_apply_user_updates(spark, tables_dirs):
    from hitlens.sources.tables import read_table
    for tables_dir in tables_dirs:
        users = read_table(spark, tables_dir, "users").collect()
        got = sorted(tuple(r) for r in social.apply_user_updates(spark, tables_dir).collect())
        assert got == replay_all(users, _log(spark, tables_dir))


def test_retraction_examples(spark):
    from hitlens.operators.keyed import resolve_retractions
    cols = "seq long, user_id string, action string, field string, name string, email string, password string"
    rows = [(1, "ann", "put", None, "a", None, None), (2, "ann", "put", None, "b", None, None),
            (3, "ann", "retract", "name", None, None, None),
            (4, "bob", "put", None, "b", None, None), (5, "bob", "retract", "name", None, None, None),
            (5, "bob", "retract", "name", None, None, None),
            (6, "cy", "retract", "email", None, None, None), (7, "cy", "put", None, None, "e", None)]
    got = sorted(tuple(r) for r in resolve_retractions(spark.createDataFrame(rows, cols)).collect())
    assert got == [("ann", "name", "a"), ("bob", "name", None), ("cy", "email", "e")]


def test_retractions_across_many_seq_chunks(spark, tables_dirs):
    """Tiny chunks force every user's log across many chunks; the answer must not change."""
    from hitlens.operators import keyed
    from hitlens.sources.tables import read_table
    for tables_dir in tables_dirs:
        log = read_table(spark, tables_dir, "user_updates")
        events = keyed._events(log.distinct())
        for width in (1, 3, 50):
            got = sorted(tuple(r) for r in keyed._surviving_versions(events, width).collect())
            assert got == replay_retractions(_log(spark, tables_dir)), width

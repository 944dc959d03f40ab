"""Reply threads against a brute-force walk up the parent pointers."""

from letterpress.plans.threads import reply_threads
from letterpress.tables import read_table
from tests.conftest import tables_dir


def brute_force(rows):
    ids = {r[0] for r in rows}
    parent = {}
    for mid, reply_to in rows:
        if reply_to is not None and reply_to in ids:
            parent[mid] = min(parent.get(mid, reply_to), reply_to)
    out = {}
    for mid in ids:
        seen, cur, depth = set(), mid, 0
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[mid] = (None, None) if cur in parent else (cur, depth)
    return out


def test_threads_small_graph(spark):
    # Made up for the test: chains, a branch, repeated and reused ids, cycles.
    rows = [("r", "null"), ("a", "r"), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("f", "e"),
            ("g", "a"), ("h", "gone"), ("s", "s"), ("t", "s"), ("x", "y"), ("y", "x"),
            ("b", "a"), ("u", None), ("v", "u"), ("v", "r"), ("w", "")]
    mails = spark.createDataFrame(rows, "message_id string, reply_to string")
    got = {r.message_id: (r.thread_root, r.depth) for r in reply_threads(mails).collect()}
    assert got == brute_force(rows)
    assert got["f"] == ("r", 6) and got["t"] == (None, None) and got["v"] == ("r", 1)


def test_threads_on_the_tables(spark):
    for folder in ("sf0.01", "odd"):
        mails = read_table(spark, tables_dir(folder), "mails")
        rows = [(r.message_id, r.reply_to) for r in mails.select("message_id", "reply_to").collect()]
        got = {r.message_id: (r.thread_root, r.depth) for r in reply_threads(mails).collect()}
        assert got == brute_force(rows)


def test_thread_sql_handles_cycles():
    import duckdb
    import pandas as pd

    from letterpress.plans.threads import REPLY_THREADS_SQL

    # Made up for the test: a chain, a self-reply and a two-mail cycle.
    rows = [("r", "null"), ("a", "r"), ("b", "a"), ("s", "s"), ("t", "s"), ("x", "y"), ("y", "x"), ("v", "u"), ("v", "r")]
    con = duckdb.connect()
    mails = pd.DataFrame(rows, columns=["message_id", "reply_to"])
    con.register("mails", mails)
    got = {m: (root, depth) for m, root, depth in con.sql(REPLY_THREADS_SQL).fetchall()}
    assert got == brute_force(rows)


def test_deep_chain_is_resolved(spark):
    # Made up for the test: a chain eight replies deep.
    rows = [("m0", None)] + [(f"m{i}", f"m{i - 1}") for i in range(1, 9)]
    mails = spark.createDataFrame(rows, "message_id string, reply_to string")
    full = {r.message_id: (r.thread_root, r.depth) for r in reply_threads(mails).collect()}
    assert full == {f"m{i}": ("m0", i) for i in range(9)}

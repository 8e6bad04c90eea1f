"""Replies that name no coin, against a walk up each thread. All comments are made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F
from rows import T0, comments, posts

from tickertide.operators.replies import implied_mentions


def test_replies_are_about_what_they_answer(spark):
    random.seed(5)
    made = posts(spark, [(f"p{k}", T0, "u", title, None, None, 0.5, 1, 0, 1) for k, title in enumerate(("btc and eth", "hello", " sol"))])
    text, parent, link, when = {}, {}, {}, {}
    for k in range(300):
        c = f"c{k}"
        text[c] = random.choice(("yes", "no", None, "ok", "so", "btc", "xrp eth") if k % 3 else ("yes",))
        parent[c] = random.choice((None, "t3_p1", "t1_gone", f"t1_c{max(k - 1, 0)}", f"t1_c{k - 1}", f"t1_c{random.randrange(300)}", f"c{k // 2}"))
        link[c], when[c] = random.choice(("t3_p0", "t3_p1", "t3_p2", "t3_never")), random.choice((None, T0, T0 + 3600.0))
    for k in range(300, 400):  # one deep thread below a comment that names a coin
        text[f"c{k}"], parent[f"c{k}"], link[f"c{k}"], when[f"c{k}"] = ("btc" if k == 300 else "deep"), f"t1_c{k - 1}", "t3_p1", T0
    text |= {"a": "x", "b": "y"}  # two that answer each other
    parent |= {"a": "t1_b", "b": "t1_a"}
    link |= {"a": "t3_p0", "b": "t3_p1"}
    when |= {"a": T0, "b": T0}
    rows = comments(spark, [(c, link[c], when[c], "u", text[c], 1, "t", 1) for c in text])
    parents = spark.createDataFrame(list(parent.items()), "id string, parent_id string")
    got = implied_mentions(made, rows.join(parents, "id")).collect()

    def names(t):
        return {x for x in ("btc", "eth", "sol", "xrp") if x in (t or "").split()}

    want = Counter()
    for c in text:
        at, passed = c, set()
        while at in text and at not in passed and not names(text[at]):
            passed.add(at)
            at = (parent[at] or "").removeprefix("t1_")
        found = names(text[at]) if at in text and at not in passed else {"t3_p0": {"btc", "eth"}, "t3_p2": {"sol"}}.get(link[c], set())
        if when[c] is not None and link[c] != "t3_never":
            want.update((when[c], coin, bool(names(text[c]))) for coin in found)
    hour = {r[0]: r[1] for r in spark.range(2).select((F.col("id") * 3600 + T0), F.timestamp_seconds(F.col("id") * 3600 + T0)).collect()}
    assert {(r.hour, r.coin): (r.named, r.implied) for r in got} == {
        (hour[t], coin): (want[t, coin, True], want[t, coin, False]) for t, coin, _ in want
    }

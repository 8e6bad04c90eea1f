"""Totals as known after each load, against the mention fact over only the rows loaded by then."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from rows import T0

from tickertide import schemas
from tickertide.operators.as_known import mentions_as_known
from tickertide.operators.mentions import mention_fact_from_logs

LOAD = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def made_up_logs(spark, seed):
    """Copies with other times and texts, posts after their comments, padded ids, loads out of order."""
    pick = random.Random(seed).choice
    loads = range(6)
    posts = [
        (pick(("p1", "p2", " p1", "p3")), pick((None, T0, T0 + 4000)), "u", pick(("btc", "eth btc", "none")), None, None, 0.5, pick((1, 2)), 0, pick((1, 2)), pick(loads))
        for _ in range(14)
    ]
    comments = [
        (f"c{pick(range(12))}", pick(("t3_p1", "t3_p2", "t3_p3", "t3_never")), pick((None, T0 + 60, T0 + 7300)), "a", pick(("btc", "sol btc", "xrp", None)), pick((1, 2)), "t", pick((1, 2)), pick(loads))
        for _ in range(40)
    ]
    return [
        spark.createDataFrame(rows, "struct<" + schema.simpleString()[7:-1] + ",load:int>")
        .withColumn("_loaded_at", F.lit(LOAD) + F.make_dt_interval(hours=F.col("load"))).drop("load")
        for rows, schema in ((posts, schemas.RAW_POSTS), (comments, schemas.RAW_COMMENTS))
    ]


@pytest.mark.parametrize("seed", range(3))
def test_totals_equal_the_fact_over_what_was_loaded(spark, seed):
    posts, comments = (df.persist() for df in made_up_logs(spark, seed))
    rows = sorted(tuple(r) for r in mentions_as_known(posts, comments).collect())
    known, seen = {}, {(r[0], r[1]) for r in rows}
    assert len(seen) == len(rows)
    for at in sorted({r[0] for df in (posts, comments) for r in df.select("_loaded_at").collect()}):
        fact = mention_fact_from_logs(*(df.where(F.col("_loaded_at") <= F.lit(at)) for df in (posts, comments)))
        want = {r[0]: tuple(r)[1:] for r in fact.where("hour IS NOT NULL").collect() if any(tuple(r)[1:])}
        new = {r[0]: r[2:] for r in rows if r[1] == at}
        assert all(known.get(hour, (0,) * 5) != totals for hour, totals in new.items())  # only changes have rows
        known |= new
        assert {hour: totals for hour, totals in known.items() if any(totals)} == want
    for df in (posts, comments):
        df.unpersist()

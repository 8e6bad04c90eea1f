"""Post and comment facts stored between loads, so that a load only counts the records it brings.

Deduplicating and counting all texts is most of the work of building the marts. A load changes the
facts of those records only of which it holds a copy; the others are taken over as they are stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators import mentions
from tickertide.operators.small import stored_small

_FACTS = {"raw_posts": mentions.post_facts, "raw_comments": mentions.comment_facts}
_TIMES = {"raw_posts": "post_time", "raw_comments": "comment_time"}


def store_facts(log: str, rows: DataFrame, folder: str, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """The facts of a whole raw log by id, written to a new ``folder`` and read from there."""
    facts = _FACTS[log](rows, coins, keep=["id"])
    facts.write.parquet(folder)
    return rows.sparkSession.read.schema(facts.schema).parquet(folder)


def facts_after_load(
    log: str, facts: DataFrame, rows: DataFrame, loaded: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """The facts of a raw log to which ``loaded`` was appended since ``facts`` were stored.

    ``rows`` is the whole log, old and new. Equal to the facts of ``rows`` made anew: of a record's
    old copies only the one that its stored fact is made of can still be chosen. So the log is read
    for records stored before and loaded again, and only around the times of their facts.
    """
    ids = loaded.select(F.col("id").alias("loaded_id")).distinct()
    stored = facts.select(F.col("id").alias("known_id"), F.unix_seconds(_TIMES[log]).alias("second"))
    known = stored_small(stored.join(ids, F.col("known_id").eqNullSafe(F.col("loaded_id")), "left_semi"))
    first, last, untimed = known.agg(F.min("second"), F.max("second"), F.count_if(F.col("second").isNull())).first()
    is_known = F.col("id").eqNullSafe(F.col("known_id"))
    near = F.lit(False)
    if first is not None:
        near |= F.col("created_utc").between(first - 1, last + 1)  # facts have whole seconds
    if untimed:
        near |= F.col("created_utc").isNull()
    # Loaded copies near those times come twice, which the dedup removes.
    copies = loaded.unionByName(rows.where(near).join(known, is_known, "left_semi"))
    return facts.join(known, is_known, "left_anti").unionByName(_FACTS[log](copies, coins, keep=["id"]))

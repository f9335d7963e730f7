"""Full-text index of messages: one row per term and message, weighted by rarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import session
from chanlake.operators import text
from chanlake.sources.warehouse import Warehouse

INDEX_TABLE = "message_search_index"
# A term's rows lie in one of so many folders.
BUCKETS = 64


def _bucket(term) -> F.Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def index_terms(fct: DataFrame) -> DataFrame:
    """(term, channel_id, message_id, occurrences, term_messages, weight).

    ``weight`` is the occurrences times ln(messages with terms / messages with this term).
    """
    found = session.settle(fct.where(F.col("message_text").isNotNull())
                           .select("channel_id", "message_id", text.words(F.col("message_text")).alias("terms"))
                           .where(F.size("terms") > 0), "message-terms")
    messages = found.count()
    rows = (found.select("channel_id", "message_id", F.explode("terms").alias("term"))
            .groupBy("term", "channel_id", "message_id").agg(F.count(F.lit(1)).alias("occurrences")))
    # Counting distinct terms text by text needs no second pass over the grouped rows.
    spread = (found.select(F.explode(F.array_distinct("terms")).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("term_messages")))
    return rows.join(spread, "term").select(
        "term", "channel_id", "message_id", "occurrences", "term_messages",
        (F.col("occurrences") * F.ln(F.lit(float(messages)) / F.col("term_messages"))).alias("weight"))


def write_index(wh: Warehouse, index: DataFrame) -> DataFrame:
    """Publish the index sorted by term in one folder per bucket of terms.

    A frequent term is spread over several files, and a file's value ranges let
    readers skip it for other terms.
    """
    order = ["bucket", "term", "channel_id", "message_id"]
    rows = index.withColumn("bucket", _bucket(F.col("term")))
    wh.write(INDEX_TABLE, rows.repartitionByRange(*order).sortWithinPartitions(*order), by=("bucket",))
    return wh.read(INDEX_TABLE).select(*index.columns)


def find_term(wh: Warehouse, term: str) -> DataFrame:
    """The messages that hold a term (in lower case), best first; reads only its bucket."""
    bucket = wh.spark.range(1).select(_bucket(F.lit(term))).first()[0]
    return (wh.read(INDEX_TABLE).where((F.col("bucket") == bucket) & (F.col("term") == term))
            .orderBy(F.desc("weight"), "channel_id", "message_id"))

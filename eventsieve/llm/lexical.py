"""Ranked lexical search that scores equal bags of words once.

A document's score for an item depends only on how often it holds the items' terms
and on its length, so copies and documents alike in these score the same:

1. Every text becomes its bag: the counts of the terms that some item has, all
   others only count towards the length. Spark adds up the corpus statistics.
2. Documents with equal bags and length weights form a class. A hash of both brings
   them together, the values themselves decide. A class keeps its k smallest ids: all
   members score the same and go by id, so no other can be among an item's best k.
3. Each class is scored once against all items that share terms with it. Its members
   then take their places by ascending id.

Items are searched in blocks with a bounded number of terms, so what tasks hold
doesn't grow with the number of items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.llm.corpus import stored, text_bytes

#: Terms, with repeats, of the items that are searched together, about.
BLOCK_TERMS = 200_000
#: Scores that a task holds at a time (classes x items).
SCORES = 4_000_000

#: Bytes of terms: digits, letters (A-Z lower-cased) and all of non-ASCII characters; others end a term.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_TERM_BYTES).split()


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted(set(terms(text))))


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, length, at, tf): terms with repeats, and the places and counts of those in the vocabulary."""

    def counted(text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        found = terms(text)
        at, tf = np.unique(np.array([vocabulary[t] for t in found if t in vocabulary], np.int32), return_counts=True)
        return len(found), at, tf.astype(np.int32)

    @F.pandas_udf("struct<length:bigint,at:array<int>,tf:array<int>>")
    def bag(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counted(text) for text in texts], columns=["length", "at", "tf"])

    return docs.select("id", bag("text").alias("bag")).select("id", "bag.*")


def _classes(bags: DataFrame, k: int) -> DataFrame:
    """Documents alike in weight ``m``, ``at`` and ``tf`` as one row with their ``k`` smallest ids."""
    same = ["hash", "m", "at", "tf"]
    hashed = bags.withColumn("hash", F.xxhash64("m", "at", "tf"))
    # Each task keeps k rows per class before the shuffle, so a class with very many copies stays small.
    member = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    few = hashed.withColumn("member", member).where(F.col("member") <= k)
    return few.groupBy(*same).agg(F.sort_array(F.collect_list("id")).alias("ids"))


def score(m: np.ndarray, at: list[np.ndarray], tf: list[np.ndarray], weights: np.ndarray, holders: list[np.ndarray], items: int) -> np.ndarray:
    """Scores (classes x items). ``holders`` lists the items that have each term."""
    scores = np.zeros((len(m), items), dtype=np.int64)
    row = np.repeat(np.arange(len(m)), [len(places) for places in at])
    term, count = np.concatenate(at), np.concatenate(tf).astype(np.int64)
    worth = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))
    by_term = np.argsort(term, kind="stable")
    for some in np.split(by_term, np.flatnonzero(np.diff(term[by_term])) + 1):
        scores[row[some][:, None], holders[term[some[0]]]] += worth[some][:, None]
    return scores


def _search_block(docs: DataFrame, items: dict[object, set[bytes]], item_type: T.DataType, k: int) -> DataFrame:
    names = list(items)
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*items.values())))}
    holders: list[list[int]] = [[] for _ in vocabulary]
    for n, name in enumerate(names):
        for term in items[name]:
            holders[vocabulary[term]].append(n)
    held = [np.array(h) for h in holders]

    bags = stored(_bags(docs, vocabulary), "bags-of-words")
    count, all_terms = bags.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.full(len(vocabulary), 0, dtype=np.int64)
    for row in bags.select(F.explode("at").alias("term")).groupBy("term").count().collect():  # a block's terms at most
        weights[row["term"]] = math.floor(1000 * math.log((2 * count + 2) / (2 * row["count"] + 1)))
    m = F.expr(f"10 + (90 * cast(length as decimal(20, 0)) * {count}) div {max(all_terms, 1)}").cast("long")
    classes = _classes(bags.where("id is not null and size(at) > 0").select("id", "at", "tf", m.alias("m")), k)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = pd.DataFrame({"item": [], "score": [], "first": [], "ids": []})
        step = max(SCORES // len(names), 1)
        for batch in batches:
            for start in range(0, len(batch), step):
                some = batch.iloc[start : start + step]
                scores = score(some["m"].to_numpy(), some["at"].to_list(), some["tf"].to_list(), weights, held, len(names))
                least = np.partition(scores, -k, axis=0)[-k] if len(some) > k else 0
                row, item = np.nonzero(scores >= np.maximum(least, 1))
                ids = some["ids"].iloc[row]
                new = pd.DataFrame({"item": item, "score": scores[row, item], "first": [i[0] for i in ids], "ids": ids.to_list()})
                top = new if top.empty else pd.concat([top, new])
                top = top.sort_values(["item", "score", "first"], ascending=[True, False, True]).groupby("item").head(k)
        if len(top):
            item = pd.Series([names[n] for n in top["item"]], dtype=object)
            yield pd.DataFrame({"item": item, "score": top["score"].to_list(), "ids": top["ids"].to_list()})

    found = T.StructType([T.StructField("item", item_type), T.StructField("score", T.LongType()), classes.schema["ids"]])
    return classes.select("m", "at", "tf", "ids").mapInPandas(best, found)


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: (item, rank, id, score), equal scores by ascending id.

    Terms are runs of ASCII letters and digits and of any other non-ASCII
    characters, A-Z lower-cased, over whole texts. A term is worth more the fewer documents hold it, and
    counts less in longer documents; all scores are whole numbers, and 0 is no match.

    Null and empty texts have no terms: as items they find nothing, as documents they
    are not found. Items with the same id are one item with the terms of all; a null
    item id is an id of its own. Documents without an id count in the statistics but
    are not found; repeated documents are found once for each row. Empty tables give
    no rows; other columns are ignored.
    """
    texts = docs.select(docs[id_col].alias("id"), text_bytes(text_col).alias("text"))
    asked = items.select(items[item_col].alias("item"), distinct_terms(text_bytes(text_col)).alias("terms"))
    asked = stored(asked.where(F.size("terms") > 0), "items")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    item_type = asked.schema["item"].dataType
    results = []
    for block in range(blocks):
        own: dict[object, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            own.setdefault(row["item"], set()).update(map(bytes, row["terms"]))
        if own:
            results.append(_search_block(texts, own, item_type, k))
    if not results:
        columns = {item_col: item_type, "rank": T.IntegerType(), id_col: docs.schema[id_col].dataType, "score": T.LongType()}
        return docs.sparkSession.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in columns.items()]))

    found = reduce(DataFrame.unionAll, results)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("ids")[0]))
    members = found.withColumn("place", place).where(F.col("place") <= k).select("item", "score", F.explode("ids").alias("id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    ranked = members.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")

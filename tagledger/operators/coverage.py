"""A short list of questions that together cover every tag."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.operators.joins import sized_join
from tagledger.session import kept

#: Questions that are weighed against each other between two passes over the tag sets.
CANDIDATES = 1000


def study_plan(questions: DataFrame, tags: DataFrame, links: DataFrame, candidates: int = CANDIDATES) -> DataFrame:
    """Questions in the order to practise them: always the one with the most tags not covered yet.

    Ties go to the smaller id.  Columns: step, question_id, new_tags, covered.

    What a question adds only shrinks as others are chosen.  So the best
    ``candidates`` of one pass are chosen from until one falls behind the last of
    them; no question outside can be better before that, and the next pass then
    leaves out the tags covered so far.  The result doesn't depend on
    ``candidates``.  Of questions with equal tags only the smallest id takes part.
    The driver holds the candidates and the covered tags, never the questions.
    """
    spark = links.sparkSession
    pairs = links.select("question_id", "tag_id").distinct()
    pairs = sized_join(pairs, tags.select(F.col("id").alias("tag_id")), ["tag_id"], "left_semi", salt_by=F.col("question_id"))
    pairs = pairs.join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
    sets = pairs.groupBy("question_id").agg(F.sort_array(F.collect_list("tag_id")).alias("tags"))
    sets = sets.groupBy("tags").agg(F.min("question_id").alias("question_id"))
    sets = kept(sets.select("question_id", F.explode("tags").alias("tag_id")), "tag-sets")

    plan, covered = [], set()
    while True:
        done = spark.createDataFrame([(t,) for t in covered], "tag_id string")
        open_ = sized_join(sets, done, ["tag_id"], "left_anti", salt_by=F.col("question_id")) if covered else sets
        gains = open_.groupBy("question_id").agg(F.count(F.lit(1)).alias("gain"), F.collect_list("tag_id").alias("tags"))
        best = gains.orderBy(F.desc("gain"), "question_id").limit(candidates).collect()
        if not best:
            return spark.createDataFrame(plan, "step int, question_id long, new_tags long, covered long")
        last = (-best[-1].gain, best[-1].question_id)
        heap = [(-r.gain, r.question_id, set(r.tags)) for r in best]  # sorted, so already a heap
        while heap and heap[0][:2] <= last:
            gain, question, new = heapq.heappop(heap)
            new -= covered
            if len(new) == -gain:
                covered |= new
                plan.append((len(plan) + 1, question, len(new), len(covered)))
            elif new:
                heapq.heappush(heap, (-len(new), question, new))

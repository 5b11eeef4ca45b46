"""Detect benchmark contamination by finding training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from closebell.llm.phrase_index import PhraseIndex
from closebell.sources.scratch import materialize, working_folder

WINDOW_WORDS = 10


def compute_benchmark_overlap(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Compute how much of each indexed document is covered by benchmark n-grams of ``window`` words.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (the number of words covered by any match), ``item_ids``
    (distinct, sorted as strings) and ``contaminated``. A match may contain up to ``slack`` intervening words.
    """
    passages = index.search(benchmark, window, slack)
    preceding_rows = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    hits = (
        passages.withColumn("uncovered", newly_covered)
        .groupBy("row")
        .agg(
            F.sum("uncovered").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    documents = index.documents().join(hits, "row", "left")
    return documents.select(
        "doc_id",
        "text_key",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Run ``compute_benchmark_overlap`` on a temporary index that is deleted afterwards.

    Returns one row per document, including those with null or duplicate ids. Null or empty text in either table has no
    words, and long texts are indexed in full. Items sharing an id count once, and a null item id becomes the empty string.
    Other columns are ignored. An empty corpus gives an empty result, and an empty benchmark flags no documents.
    """
    with working_folder(documents.sparkSession, "phrase-index") as temp_dir:
        index = PhraseIndex.build(documents, f"{temp_dir}/postings")
        return materialize(
            compute_benchmark_overlap(index, benchmark, window, slack), "contamination"
        )

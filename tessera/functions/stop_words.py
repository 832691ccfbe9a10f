"""Stop lists.

``ENGLISH`` is Spark's default English stop list, the one returned by
``pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english")`` (181
words, in its own order).  It is frozen here so that jobs and SQL checks that
run without a Spark ML call see the same words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's default English stop list, 181 words, in Spark's order.
ENGLISH = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm "
    "you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't "
    "mustn't can't couldn't cannot could here's how's let's ought that's there's what's "
    "when's where's who's why's would"
).split()

# Stop lists up to this size may be written into an expression; longer ones are joined.
MAX_INLINE_STOP_WORDS = 10_000


def word_table(spark: SparkSession, stop_words: DataFrame | Sequence[str]) -> DataFrame:
    """The distinct stop words of a list, or of a table's first column, as a ``word`` column."""
    if not isinstance(stop_words, DataFrame):
        stop_words = spark.createDataFrame([(w,) for w in stop_words], "word string")
    word = F.col(stop_words.columns[0]).alias("word")
    return stop_words.select(word).where(F.col("word").isNotNull()).distinct()


def inline_words(words: DataFrame, most: int = MAX_INLINE_STOP_WORDS) -> list[str] | None:
    """The words of a :func:`word_table` for use in an expression, or None if there are more than ``most``."""
    rows = words.limit(most + 1).collect()
    return sorted(r.word for r in rows) if len(rows) <= most else None

"""Jobs over free text: the ``documents`` table (doc_id, text, ...).

Texts run from one word to tens of thousands; they are tokenized inside the JVM and
counted with partial aggregation, so a frequent word is combined in every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import ASCII_SPACE_RUN
from rowsmith.operators import summaries
from rowsmith.sources.tables import read_table


def token_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each token: pieces between runs of ASCII white space (space, tab,
    newline, carriage return, form feed), compared exactly; null text adds nothing."""
    words = texts.select(F.explode(F.split(F.col(column), ASCII_SPACE_RUN)).alias("word")).where(F.col("word") != "")
    return summaries.count_by(words, ["word"], "count")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over the whole text of every document."""
    return token_counts(read_table(spark, folder, "documents", ["text"]))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

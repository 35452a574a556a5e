"""Token counting over document texts."""

from __future__ import annotations

from rowsmith.plans import texts as X

from frames import check_against_sql, rows_of_spark


def test_word_count_matches_sql(spark, sf_small, duck):
    check_against_sql(X.word_count(spark, sf_small), duck, X.WORD_COUNT_SQL)


def test_word_count_on_odd_rows(spark, odd_dir, duck_odd):
    check_against_sql(X.word_count(spark, odd_dir), duck_odd, X.WORD_COUNT_SQL)


def test_tokens_keep_case_and_punctuation(spark):
    # 'to be,', two spaces, 'To', a tab, 'to'; a no-break space stays inside a token
    df = spark.createDataFrame([("to be,  To\tto",), ("a b\r\nc\fd",), (None,), ("",)], "text string")
    got = dict(rows_of_spark(X.token_counts(df)))
    assert got == {"to": 2, "be,": 1, "To": 1, "a b": 1, "c": 1, "d": 1}

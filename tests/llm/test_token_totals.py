"""Token totals after inserts, revisions, deletions and repeated commits.  All rows are made up for the test."""

import random
from collections import Counter

from cadence.llm.token_totals import changes_between, commit, signed_changes, totals

COUNTS = "source string, lang string, tokenizer string, n_tokens int"


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_totals_follow_the_changes(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), COUNTS)
    folder = str(tmp_path / "totals")
    commit(signed_changes(rows(("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", None))), folder, "1")
    for _ in range(2):
        commit(signed_changes(rows(("a", "en", "v2", 6)), rows(("a", "en", "v1", 5), (None, None, "v1", None))), folder, "2")
    assert as_rows(totals(spark, folder)) == [("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6)]
    commit(signed_changes(rows()), folder, "2")
    assert as_rows(totals(spark, folder)) == [("a", "en", "v1", 2, 12), (None, None, "v1", 1, 0)]


def test_totals_of_nothing(spark, tmp_path):
    commit(signed_changes(spark.createDataFrame([], COUNTS)), str(tmp_path / "none"), "a/b c=1")
    assert totals(spark, str(tmp_path / "none")).count() == 0


def test_random_revisions_equal_a_full_count(spark, tmp_path):
    rng, corpus, folder = random.Random(4), {}, str(tmp_path / "totals")
    table = lambda state: spark.createDataFrame([(i, *r, "extra") for i, r in state.items()], f"doc_id long, {COUNTS}, batch string")
    for day in range(3):
        before = dict(corpus)
        for i in rng.sample(range(60), 30):
            corpus[i] = (rng.choice(["web", "book", None]), rng.choice(["en", None]), rng.choice(["v1", "v2"]), rng.choice([None, 0, 3, 900]))
        for i in rng.sample(sorted(corpus), 8):
            del corpus[i]
        commit(changes_between(table(before), table(corpus)), folder, f"day {day}")
    documents, tokens = Counter(r[:3] for r in corpus.values()), Counter()
    for r in corpus.values():
        tokens[r[:3]] += r[3] or 0
    assert as_rows(totals(spark, folder)) == sorted([(*k, n, tokens[k]) for k, n in documents.items()], key=str)

"""Single documents that could stop a whole run: very long, broken or endlessly repeated ones.  All texts are made up."""

import time

import pytest
from pyspark.sql import functions as F

from cadence.llm.near_duplicates import near_duplicates
from cadence.llm.pages import page_blocks
from cadence.llm.personal_data import SpanModel, find_personal_data, redact

MODEL = SpanModel("0.9D", {"email": 0.5, "phone": 0.5})


@pytest.mark.parametrize("html, text", [
    ("<p>kept</p>" + "<a " * 300_000, "kept"),
    ("<p>kept</p>" + '<a "' * 250_000 + ">", "kept"),
    ("<div>" * 20_000 + "kept" + "</p>" * 200_000, "kept"),
    ("<head>" * 150_000 + "kept", "kept"),
    ("kept " + "<" * 1_000_000, "kept"),
    ('<p title="a > b" class=x>kept</p><p title="never ended>too</p>', "kept"),
])
def test_broken_pages_take_linear_time(html, text):
    begin = time.monotonic()
    found = [block[-1] for block in page_blocks(html)]
    assert found[0].startswith(text)
    assert time.monotonic() - begin < 5


def spans_of(spark, text):
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(documents, MODEL).select("base", "spans").first()
    return [(m.kind, m.start, m.end) for m in found.base], [(m.kind, m.start, m.end) for m in found.spans], redact(documents, MODEL).first().text


def test_a_megabyte_of_one_address(spark):
    text = "a@b" + ".c" * 500_000
    assert spans_of(spark, text) == ([("email", 0, len(text))],) * 2 + ("<email>",)


def test_very_many_addresses_in_one_text(spark):
    names = [f"u{i}@made-up{i}.org" for i in range(20_000)]
    base, spans, redacted = spans_of(spark, ", ".join(names))
    places, at = [], 0
    for name in names:
        places.append(("email", at, at + len(name)))
        at += len(name) + 2
    assert base == spans == places
    assert redacted == ", ".join(["<email>"] * len(names))


def test_spans_that_overlap_and_short_addresses(spark):
    base, spans, redacted = spans_of(spark, "ask 8.8.8.8, écrire à ann [at] made-up [dot] org ou +49 30 1234567 ok")
    assert base == [("ip", 4, 11), ("phone", 52, 66)]
    assert spans == [("email", 22, 48), *base]
    assert redacted == "ask <ip>, écrire à <email> ou <phone> ok"


def test_rows_that_repeat_an_id_cost_no_more_than_one(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:-3])), (3, "something else altogether")]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("copy")
    begin = time.monotonic()
    found = near_duplicates(rows).groupBy("doc_id", "component_id").count().collect()
    assert {tuple(r) for r in found} == {(1, 1, 1000), (2, 1, 1000), (3, 3, 1000)}
    assert time.monotonic() - begin < 90
